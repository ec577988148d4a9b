"""Ingestion jobs: typed reads, cleaning, latest versions, quarantine, merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskspark.functions.columns import trim_lower, utc_instant
from riskspark.plans.common import CURRENT_PAYMENTS_SQL, CURRENT_SERIES_SQL, output_dir, write_table
from riskspark.sources.schemas import FEATURES
from riskspark.sources.tables import (
    clean_applications,
    current_payments,
    current_series,
    read_table,
)


# ------------------------------------------------------------ applications

def applications_ingest(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Clean applicant table: one row per application, NaN features as NULL,
    channel trimmed and lower-cased, completeness and maturity flags."""
    apps = clean_applications(read_table(spark, source_dir, "applications"))
    complete = None
    for f in FEATURES:
        c = F.col(f).isNotNull()
        complete = c if complete is None else complete & c
    clean = apps.withColumns(
        {
            "channel": trim_lower("channel"),
            "complete": complete,
            "matured": F.col("defaulted").isNotNull(),
        }
    )
    return write_table(clean, output_dir(spark, "applications_ingest", target_dir))


APPLICATIONS_INGEST_SQL = """
SELECT application_id, customer_id, applied_at,
       lower(regexp_replace(channel, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')) AS channel,
       income, dti, bureau_score, tenure, amount, defaulted,
       income IS NOT NULL AND dti IS NOT NULL AND bureau_score IS NOT NULL
           AND tenure IS NOT NULL AND amount IS NOT NULL AS complete,
       defaulted IS NOT NULL AS matured
FROM (
    SELECT application_id, customer_id, applied_at, channel,
           CASE WHEN lower(CAST(income AS VARCHAR)) LIKE '%nan' THEN NULL ELSE income END AS income,
           CASE WHEN lower(CAST(dti AS VARCHAR)) LIKE '%nan' THEN NULL ELSE dti END AS dti,
           CASE WHEN lower(CAST(bureau_score AS VARCHAR)) LIKE '%nan' THEN NULL ELSE bureau_score END AS bureau_score,
           CASE WHEN lower(CAST(tenure AS VARCHAR)) LIKE '%nan' THEN NULL ELSE tenure END AS tenure,
           CASE WHEN lower(CAST(amount AS VARCHAR)) LIKE '%nan' THEN NULL ELSE amount END AS amount,
           defaulted
    FROM (SELECT DISTINCT * FROM applications))
"""


# ------------------------------------------------------------ loan book

def validate_loans(raw: DataFrame) -> DataFrame:
    """Distinct loan rows with a ``reason`` column, NULL for valid loans.

    A loan_id with more than one distinct row is a conflicting key: all its
    rows are rejected, since no rule says which one is right.
    """
    rows = raw.distinct()
    n = F.count(F.lit(1)).over(Window.partitionBy("loan_id"))
    p = F.col("principal")
    reason = (
        F.when(F.col("_n") > 1, F.lit("duplicate_key"))
        .when(p.isNull(), F.lit("missing_principal"))
        .when(F.isnan(p) | (p <= 0), F.lit("non_positive_principal"))
        .when(F.col("opened_on").isNull(), F.lit("missing_opened_on"))
    )
    return rows.withColumn("_n", n).withColumn("reason", reason).drop("_n")


def loan_accounts_ingest(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Clean loan table; rejected loans go to ``<target>/quarantine`` with a reason."""
    raw = read_table(spark, source_dir, "loan_accounts")
    checked = validate_loans(raw)
    out = output_dir(spark, "loan_accounts_ingest", target_dir)
    checked = write_table(checked, f"{out}/_checked")
    write_table(checked.filter(F.col("reason").isNotNull()), f"{out}/quarantine")
    return write_table(checked.filter(F.col("reason").isNull()).select(*raw.columns), f"{out}/loans")


LOAN_ACCOUNTS_INGEST_SQL = """
WITH d AS (SELECT DISTINCT * FROM loan_accounts),
c AS (SELECT *, count(*) OVER (PARTITION BY loan_id) AS n FROM d)
SELECT loan_id, customer_id, application_id, opened_on, principal, product, term_months,
       branch, status
FROM c
WHERE n = 1 AND principal IS NOT NULL AND NOT isnan(principal) AND principal > 0
  AND opened_on IS NOT NULL
"""


# ------------------------------------------------------------ repayments

def validate_payments(current: DataFrame, loans: DataFrame) -> DataFrame:
    """Current payments with a ``reason`` column, NULL for valid ones.

    The loan lookup is a left join with the payments on the streamed side, so
    adaptive execution can split the partition of the one very large loan.
    """
    known = loans.select("loan_id").distinct().withColumn("_known", F.lit(True))
    joined = current.join(known, "loan_id", "left")
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown_loan"))
        .when(F.col("days_late") < 0, F.lit("negative_days_late"))
        .when(F.col("paid") < 0, F.lit("negative_paid"))
    )
    return joined.withColumn("reason", reason).select(*current.columns, "reason")


def repayments_ingest(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Clean current repayments; invalid current versions are quarantined.

    Rerunning on the same input writes the same table: the version choice and
    the checks are deterministic functions of the rows.
    """
    raw = read_table(spark, source_dir, "repayments")
    loans = read_table(spark, source_dir, "loan_accounts")
    checked = validate_payments(current_payments(raw), loans)
    out = output_dir(spark, "repayments_ingest", target_dir)
    checked = write_table(checked, f"{out}/_checked")
    write_table(checked.filter(F.col("reason").isNotNull()), f"{out}/quarantine")
    return write_table(checked.filter(F.col("reason").isNull()).drop("reason"), f"{out}/repayments")


REPAYMENTS_INGEST_SQL = f"""
WITH cp AS ({CURRENT_PAYMENTS_SQL})
SELECT cp.* FROM cp
WHERE cp.loan_id IN (SELECT loan_id FROM loan_accounts)
  AND coalesce(cp.days_late, 0) >= 0 AND coalesce(cp.paid, 0) >= 0
"""


def repayments_incremental_merge(spark: SparkSession, source_dir: str,
                                 cutoff: str = "2026-07-01T00:00:00",
                                 target_dir: str | None = None) -> DataFrame:
    """Build the current repayments table from deliveries before ``cutoff``,
    then upsert the later deliveries by payment_id (latest loaded_at wins).

    The merge only touches payment_ids present in the new batch: untouched
    rows pass through an anti join, touched ones are re-decided from their old
    and new versions.
    """
    raw = read_table(spark, source_dir, "repayments")
    at = utc_instant(cutoff)
    out = output_dir(spark, "repayments_incremental_merge", target_dir)
    initial = write_table(current_payments(raw.filter(F.col("loaded_at") < at)), f"{out}/initial")
    batch = current_payments(raw.filter(F.col("loaded_at") >= at))
    touched = batch.select("payment_id")
    untouched = initial.join(touched, "payment_id", "left_anti")
    redecided = current_payments(initial.join(touched, "payment_id", "left_semi").unionByName(batch))
    merged = untouched.unionByName(redecided).select(*raw.columns)
    return write_table(merged, f"{out}/merged")


REPAYMENTS_INCREMENTAL_MERGE_SQL = f"SELECT * FROM ({CURRENT_PAYMENTS_SQL})"


# ---------------------------------------------------------------- series

def macro_series_ingest(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Current revision of every series point, NULL values dropped, negative
    values flagged as suspect."""
    series = current_series(read_table(spark, source_dir, "macro_series"))
    clean = series.select(
        "series_id", "region_code", "indicator", "period", "value", "revision",
        (F.col("value") < 0).alias("suspect"),
    )
    return write_table(clean, output_dir(spark, "macro_series_ingest", target_dir))


MACRO_SERIES_INGEST_SQL = f"""
SELECT series_id, region_code, indicator, period, value, revision, value < 0 AS suspect
FROM ({CURRENT_SERIES_SQL})
"""


# ------------------------------------------------------------ workbooks

WORKBOOK_SERIES_SCHEMA = "series_id bigint, region_code string, indicator string, period bigint, value double"


def workbook_series_ingest(spark: SparkSession, workbook_dir: str, target_dir: str | None = None) -> DataFrame:
    """One typed table of yearly series values from a folder of workbooks
    (first sheet, header row).  Rows without a series or a period are
    dropped; the workbook each row came from is kept."""
    from pyspark.sql.types import StructType

    from riskspark.sources.workbooks import read_workbooks

    rows = read_workbooks(spark, workbook_dir, StructType.fromDDL(WORKBOOK_SERIES_SCHEMA))
    clean = rows.filter(F.col("series_id").isNotNull() & F.col("period").isNotNull())
    return write_table(clean, output_dir(spark, "workbook_series_ingest", target_dir))
