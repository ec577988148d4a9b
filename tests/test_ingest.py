import pytest
from pyspark.sql import functions as F

from riskspark.plans import ingest as I
from tests.conftest import ODD, SF
from tests.oracle import assert_matches

CASES = [
    (I.applications_ingest, I.APPLICATIONS_INGEST_SQL),
    (I.loan_accounts_ingest, I.LOAN_ACCOUNTS_INGEST_SQL),
    (I.repayments_ingest, I.REPAYMENTS_INGEST_SQL),
    (I.repayments_incremental_merge, I.REPAYMENTS_INCREMENTAL_MERGE_SQL),
    (I.macro_series_ingest, I.MACRO_SERIES_INGEST_SQL),
]


@pytest.mark.parametrize("base", [SF, ODD], ids=["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, base, job, sql):
    assert_matches(job(spark, base), base, sql)


def test_repayments_quarantine_accounts_for_every_payment(spark, tmp_path):
    out = str(tmp_path / "rep")
    clean = I.repayments_ingest(spark, ODD, target_dir=out)
    quarantine = spark.read.parquet(f"{out}/quarantine")
    raw = spark.read.parquet(f"{ODD}/repayments.parquet")
    assert clean.count() + quarantine.count() == raw.select("payment_id").distinct().count()
    assert clean.groupBy("payment_id").count().filter("count > 1").count() == 0
    again = I.repayments_ingest(spark, ODD, target_dir=str(tmp_path / "rep2"))
    assert sorted(clean.collect()) == sorted(again.collect())


@pytest.mark.parametrize("cutoff", ["2020-01-01T00:00:00", "2026-07-01T00:00:00", "2030-01-01T00:00:00"])
def test_merge_equals_full_build_for_any_cutoff(spark, cutoff):
    merged = I.repayments_incremental_merge(spark, ODD, cutoff=cutoff)
    assert_matches(merged, ODD, I.REPAYMENTS_INCREMENTAL_MERGE_SQL)


def test_channel_case_and_spaces_do_not_matter(spark):
    apps = I.applications_ingest(spark, SF)
    channels = {r[0] for r in apps.select("channel").distinct().collect()}
    assert channels <= {"branch", "online", "broker", "phone", None}
    assert apps.groupBy("application_id").count().filter(F.col("count") > 1).count() == 0
