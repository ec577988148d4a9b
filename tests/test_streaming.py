import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from riskspark.plans.servicing import VINTAGE_REPORT_SQL, vintage_report
from riskspark.sources.schemas import REPAYMENTS, SCHEMAS
from riskspark.sources.tables import current_payments
from riskspark.streaming import jobs as S
from riskspark.streaming.upsert import LatestVersions, SegmentTable
from tests.conftest import ODD, SF
from tests.oracle import assert_matches


def _work(tmp_path):
    return str(tmp_path / f"work-{uuid.uuid4().hex}")


@pytest.mark.parametrize("base", [SF, ODD], ids=["sf0.01", "odd"])
def test_stream_results_match_duckdb_sql(spark, base, tmp_path):
    assert_matches(S.repayments_stream_upsert(spark, base, work_dir=_work(tmp_path)), base,
                   S.REPAYMENTS_STREAM_UPSERT_SQL)
    assert_matches(S.vintage_streaming(spark, base, work_dir=_work(tmp_path)), base, VINTAGE_REPORT_SQL)
    assert_matches(S.payment_status_stream(spark, base, work_dir=_work(tmp_path)), base,
                   S.PAYMENT_STATUS_STREAM_SQL)
    assert_matches(S.score_drift_stream(spark, base, work_dir=_work(tmp_path)), base, S.SCORE_DRIFT_STREAM_SQL)


def _deliveries_by_month(spark, base, folder, months=None):
    """Write the repayments as one file per load year, oldest first."""
    raw = spark.read.parquet(f"{base}/repayments.parquet").withColumn(
        "_m", F.date_format(F.col("loaded_at"), "yyyy"))
    all_months = sorted(r[0] for r in raw.select("_m").distinct().collect())
    for m in (months or all_months):
        raw.filter(F.col("_m") == m).drop("_m").coalesce(1).write.mode("overwrite").parquet(f"{folder}/{m}")
    return all_months


def test_restart_resumes_without_loss_or_repeats(spark, tmp_path):
    src = str(tmp_path / "incoming")
    months = _deliveries_by_month(spark, ODD, src, months=[])
    half = len(months) // 2
    _deliveries_by_month(spark, ODD, src, months=months[:half])
    work = _work(tmp_path)
    # first run stops once the files present so far are consumed
    S.vintage_streaming(spark, ODD, work_dir=work, source=f"{src}/*", max_files_per_trigger=2)
    _deliveries_by_month(spark, ODD, src, months=months[half:])
    again = S.vintage_streaming(spark, ODD, work_dir=work, source=f"{src}/*", max_files_per_trigger=2)
    assert_matches(again, ODD, VINTAGE_REPORT_SQL)
    upsert = S.repayments_stream_upsert(spark, ODD, work_dir=_work(tmp_path), source=f"{src}/*",
                                        max_files_per_trigger=5)
    assert_matches(upsert, ODD, S.REPAYMENTS_STREAM_UPSERT_SQL)
    assert upsert.groupBy("payment_id").count().filter("count > 1").count() == 0


def test_corrections_that_arrive_one_by_one_count(spark, tmp_path):
    """One large file, then corrections in files of their own, a batch for each."""
    base, incoming = str(tmp_path / "tables"), str(tmp_path / "incoming")
    paid, loaded = dt.date(2025, 3, 5), dt.datetime(2025, 3, 6)
    loans = [(k, k, None, dt.date(2025, 1, 1), 1000.0, "personal", 12, "north", "active") for k in range(8)]
    spark.createDataFrame(loans, SCHEMAS["loan_accounts"]).write.parquet(f"{base}/loan_accounts.parquet")
    payments = [(10 * k + n, k, paid, 10.0, 0, "app", loaded, None) for k in range(8) for n in range(5)]
    scores = [(10 * k + n, 10 * k + n, "m", loaded, 0.1) for k in range(8) for n in range(5)]
    rows = {"repayments": [payments], "score_log": [scores]}
    for n in range(3):
        later = loaded + dt.timedelta(days=n + 1)
        rows["repayments"].append([(n, 0, paid, 10.0, 60, "app", later, None)])
        rows["score_log"].append([(100 + n, n, "m", later, 0.9)])
    for name, files in rows.items():
        for n, part in enumerate(files):
            file = spark.createDataFrame(part, SCHEMAS[name]).coalesce(1)
            file.write.parquet(f"{incoming}/{name}/{n}")
            file.write.mode("append").parquet(f"{base}/{name}.parquet")
    vintage = S.vintage_streaming(spark, base, _work(tmp_path), f"{incoming}/repayments/*", max_files_per_trigger=1)
    assert [(r.loans, r.late) for r in vintage.collect()] == [(r.loans, r.late) for r in vintage_report(spark, base).collect()] == [(8, 3)]
    drift = S.score_drift_stream(spark, base, _work(tmp_path), f"{incoming}/score_log/*", max_files_per_trigger=1).first()
    assert (drift.scored, drift.high_share) == (40, 3 / 40) and drift.mean_pd == pytest.approx((37 * 0.1 + 3 * 0.9) / 40)


def _versions(spark, path):
    return LatestVersions(spark, str(path), ["payment_id"], ["loaded_at"])


def test_replayed_batch_changes_nothing(spark, tmp_path):
    raw = spark.read.schema(REPAYMENTS).parquet(f"{ODD}/repayments.parquet")
    table = _versions(spark, tmp_path / "t")
    counts = SegmentTable(spark, str(tmp_path / "c"), S._summed(["loan_id", "_paid_m"], ["_payments", "_late"]))
    table.commit(table.stage(table.merge(raw.where(F.year("loaded_at") < 2024))), 0)
    counts.commit(counts.stage(S.monthly_changes(table.read().withColumn("_sign", F.lit(1)))), 0)
    staged = table.stage(table.merge(raw.where(F.year("loaded_at") >= 2024)))
    counts.commit(counts.stage(S.monthly_changes(table.changes(staged))), 1)
    # Stopped before the versions counted: a new process finds the counts done and the versions not.
    table, again = _versions(spark, tmp_path / "t"), SegmentTable(spark, counts.path, counts.merge)
    assert (table.batch_id, again.batch_id) == (0, 1)
    table.commit(table.stage(table.merge(raw.where(F.year("loaded_at") >= 2024))), 1)
    want = current_payments(raw)
    got = _versions(spark, tmp_path / "t").read()
    assert got.count() == want.count() and got.exceptAll(want).count() == 0
    sums = S.monthly_changes(want.withColumn("_sign", F.lit(1)))
    assert again.read().exceptAll(sums).count() == 0 and sums.exceptAll(again.read()).count() == 0


def test_small_batches_write_little_and_leave_few_folders(spark, tmp_path):
    table = _versions(spark, tmp_path / "t")
    rows = spark.range(5000).selectExpr("id AS payment_id", "0 AS loaded_at", "id AS paid")
    table.commit(table.stage(rows), 0)
    large = table.segments[0]
    for n in range(1, 9):
        table.commit(table.stage(rows.where(f"payment_id % 1000 = {n}").withColumn("loaded_at", F.lit(n))), n)
        assert table.segments[0] == large and len(table.segments) <= 4
    assert table.read().where("loaded_at > 0").count() == 40 and table.read().count() == 5000
    table.commit(table.stage(rows.withColumn("loaded_at", F.lit(9))), 9)
    assert [n for _, n in table.segments] == [5000]


def test_an_unreadable_manifest_stops_the_stream(spark, tmp_path):
    work = _work(tmp_path)
    S.repayments_stream_upsert(spark, ODD, work_dir=work)
    manifest = f"{work}/payments/versions/manifest"
    for name in os.listdir(manifest):
        if name.endswith(".parquet"):
            with open(f"{manifest}/{name}", "wb") as f:  # damaged on purpose
                f.write(b"not a table")
            os.remove(f"{manifest}/.{name}.crc")
    with pytest.raises(Exception, match="(?i)parquet"):
        S.repayments_stream_upsert(spark, ODD, work_dir=work)


def test_stream_quarantine_accounts_for_every_payment(spark, tmp_path):
    work = _work(tmp_path)
    table = S.repayments_stream_upsert(spark, ODD, work_dir=work)
    quarantine = S.stream_quarantine(spark, f"{work}")
    raw = spark.read.parquet(f"{ODD}/repayments.parquet")
    assert table.count() + quarantine.count() == raw.select("payment_id").distinct().count()
    assert quarantine.filter("reason IS NULL").count() == 0
    assert table.join(quarantine, "payment_id", "left_semi").count() == 0
