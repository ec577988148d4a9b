"""Streaming jobs: repayments and score-log deliveries folded into current
tables, with the servicing and drift reports kept up to date.  Each function
runs its query over everything available and returns the final table; rerunning
with the same ``work_dir`` resumes from the checkpoint and reads only new files.

A batch writes its own rows.  Reports that aggregate over all payments or scores
are kept as counts to which a batch adds its new versions and from which it takes
the versions that these replace.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.functions.columns import month_index, nan_to_null, utc_month_label
from riskspark.plans.common import CURRENT_PAYMENTS_SQL, LATEST_SCORES_SQL, output_dir
from riskspark.plans.ingest import validate_payments
from riskspark.plans.servicing import LATE_DAYS, recent_status, vintage_from_monthly
from riskspark.sources.schemas import REPAYMENTS, SCORE_LOG
from riskspark.sources.tables import read_table, table_path
from riskspark.streaming.upsert import LatestVersions, SegmentTable, run_stream, stream_source

HIGH_RISK_PD = 0.20


def _payments(spark: SparkSession, work_dir: str) -> LatestVersions:
    return LatestVersions(spark, f"{work_dir.rstrip('/')}/payments/versions", ["payment_id"], ["loaded_at"])


def _summed(keys: list[str], sums: list[str]):
    """Merge rule: ``sums`` added up per ``keys``, without keys that all changes have
    cancelled out for.  A key may lack rows in some batches and have other sums there,
    which only the total over all batches completes."""
    left = reduce(or_, [F.col(c) != 0 for c in sums])
    return lambda df: df.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums]).where(left)


def repayments_stream_upsert(spark: SparkSession, source_dir: str, work_dir: str | None = None,
                             source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Clean current repayments kept up to date from a stream of deliveries.

    Every version is checked against the loan book as it arrives and kept with
    the outcome, so a payment whose latest version is invalid is quarantined
    (with a reason) and absent from the table."""
    work = output_dir(spark, "repayments_stream_upsert", work_dir)
    loans = read_table(spark, source_dir, "loan_accounts")
    stream = stream_source(spark, source or table_path(source_dir, "repayments"), REPAYMENTS, max_files_per_trigger)
    table = _payments(spark, work)
    run_stream(stream, table, f"{work}/payments/progress", prepare=lambda batch: validate_payments(table.merge(batch), loans))
    return table.read().filter(F.col("reason").isNull()).select(*REPAYMENTS.fieldNames())


def stream_quarantine(spark: SparkSession, work_dir: str) -> DataFrame:
    """Payments whose latest version failed the checks, with the reason."""
    return _payments(spark, work_dir).read().filter(F.col("reason").isNotNull()).select(*REPAYMENTS.fieldNames(), "reason")


REPAYMENTS_STREAM_UPSERT_SQL = f"""
WITH cp AS ({CURRENT_PAYMENTS_SQL})
SELECT cp.* FROM cp
WHERE cp.loan_id IN (SELECT loan_id FROM loan_accounts)
  AND coalesce(cp.days_late, 0) >= 0 AND coalesce(cp.paid, 0) >= 0
"""


def monthly_changes(changes: DataFrame) -> DataFrame:
    """Payments and late payments that come or go per (loan, payment month)."""
    late = (F.coalesce(F.col("days_late"), F.lit(0)) > LATE_DAYS).cast("long")
    return changes.groupBy("loan_id", month_index("paid_on").alias("_paid_m")).agg(
        F.sum("_sign").alias("_payments"), F.sum(late * F.col("_sign")).alias("_late"))


def vintage_streaming(spark: SparkSession, source_dir: str, work_dir: str | None = None,
                      source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The vintage report refreshed after every batch of repayment deliveries.

    It is aggregated from late counts per (loan, payment month), which a
    correction leaves with its old version and enters with its new one."""
    work = output_dir(spark, "vintage_streaming", work_dir)
    loans = read_table(spark, source_dir, "loan_accounts")
    stream = stream_source(spark, source or table_path(source_dir, "repayments"), REPAYMENTS, max_files_per_trigger)
    monthly = SegmentTable(spark, f"{work}/monthly", _summed(["loan_id", "_paid_m"], ["_payments", "_late"]))

    def report() -> None:
        vintage_from_monthly(loans, monthly.read().where("_payments != 0")).select("cohort", "age", "loans", "late", "rate_pct").write.mode(
            "overwrite").parquet(f"{work}/report")

    run_stream(stream, _payments(spark, work), f"{work}/payments/progress", lambda batch: batch.drop("channel", "memo"),
               monthly, monthly_changes, report)
    return spark.read.parquet(f"{work}/report").orderBy("cohort", "age")


def payment_status_stream(spark: SparkSession, source_dir: str, since: str = "2026-03-01",
                          min_principal: float = 10000.0, work_dir: str | None = None,
                          source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Delinquency status of the current version of every recent payment on a
    large enough loan, from the repayment stream.  All current payments are kept,
    so a correction can move a payment into the report or out of it."""
    work = output_dir(spark, "payment_status_stream", work_dir)
    loans = read_table(spark, source_dir, "loan_accounts")
    stream = stream_source(spark, source or table_path(source_dir, "repayments"), REPAYMENTS, max_files_per_trigger)
    table = _payments(spark, work)
    run_stream(stream, table, f"{work}/payments/progress", lambda batch: batch.drop("channel", "memo"))
    return recent_status(loans, table.read(), since, min_principal).select(
        "payment_id", "loan_id", "principal", "paid_on", "days_late", "status")


PAYMENT_STATUS_STREAM_SQL = f"""
WITH cp AS ({CURRENT_PAYMENTS_SQL})
SELECT p.payment_id, p.loan_id, l.principal, p.paid_on, p.days_late,
       CASE WHEN p.days_late = 0 THEN 'current'
            WHEN p.days_late BETWEEN 1 AND 30 THEN 'early'
            ELSE 'critical' END AS status
FROM cp p JOIN loan_accounts l ON l.loan_id = p.loan_id
WHERE p.paid_on >= DATE '2026-03-01' AND l.principal > 10000
"""


_DRIFT_SUMS = ["scored", "null_pd", "_nan", "_sum_pd", "_high"]


def drift_changes(changes: DataFrame, high: float = HIGH_RISK_PD) -> DataFrame:
    """Score counts that come or go per (model, scoring month).  NaN is counted
    apart from the sum, which could not lose it again."""
    sign, pd = F.col("_sign"), F.col("pd")
    return changes.groupBy("model_name", utc_month_label("scored_at").alias("month")).agg(
        F.sum(sign).alias("scored"),
        F.sum(pd.isNull().cast("long") * sign).alias("null_pd"),
        F.sum(F.coalesce(F.isnan(pd), F.lit(False)).cast("long") * sign).alias("_nan"),
        F.sum(F.coalesce(nan_to_null("pd"), F.lit(0.0)) * sign).alias("_sum_pd"),
        F.sum(F.coalesce(pd > F.lit(high), F.lit(False)).cast("long") * sign).alias("_high"))


def drift_summary(counts: DataFrame) -> DataFrame:
    """Per model and month: rows, failed scorings, mean PD and the share of PDs
    above the high-risk level."""
    n = F.col("scored") - F.col("null_pd")
    total = F.when(F.col("_nan") > 0, F.lit(float("nan"))).otherwise(F.col("_sum_pd"))
    return counts.select("model_name", "month", F.col("scored").cast("long"), F.col("null_pd").cast("long"),
                         F.when(n > 0, total / n).alias("mean_pd"), F.when(n > 0, F.col("_high") / n).alias("high_share"))


def score_drift_stream(spark: SparkSession, source_dir: str, work_dir: str | None = None,
                       source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Monthly per-model score counts, mean PD and high-risk share, kept up to
    date from the score log stream; a re-score replaces the earlier score and
    moves the application to the month of its new score."""
    work = output_dir(spark, "score_drift_stream", work_dir)
    stream = stream_source(spark, source or table_path(source_dir, "score_log"), SCORE_LOG, max_files_per_trigger)
    scores = LatestVersions(spark, f"{work}/scores/versions", ["application_id", "model_name"], ["scored_at", "score_id"])
    monthly = SegmentTable(spark, f"{work}/monthly", _summed(["model_name", "month"], _DRIFT_SUMS))
    run_stream(stream, scores, f"{work}/scores/progress", counts=monthly, count=drift_changes)
    return drift_summary(monthly.read().where("scored != 0"))


SCORE_DRIFT_STREAM_SQL = f"""
WITH l AS (SELECT *, strftime(scored_at AT TIME ZONE 'UTC', '%Y-%m') AS month FROM ({LATEST_SCORES_SQL}))
SELECT model_name, month, count(*) AS scored, count(*) FILTER (WHERE pd IS NULL) AS null_pd,
       avg(pd) AS mean_pd,
       CASE WHEN count(pd) > 0 THEN count(*) FILTER (WHERE pd > 0.2) / count(pd) END AS high_share
FROM l GROUP BY ALL
"""
