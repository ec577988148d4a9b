"""Small helpers shared by the jobs: writing result tables and SQL fragments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskspark.session import run_dir


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back.

    Reading back cuts the lineage: later steps start from stored files, so a
    lost executor recomputes nothing upstream of the write.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)


def output_dir(df_or_spark, job: str, target_dir: str | None) -> str:
    spark = getattr(df_or_spark, "sparkSession", df_or_spark)
    return target_dir.rstrip("/") if target_dir else run_dir(spark, job)


# DuckDB text of the shared cleaning steps, used by the DuckDB SQL of the
# jobs.  Each is a CTE body over the raw view of the same table name.
DISTINCT_APPLICATIONS_SQL = """
    SELECT application_id, customer_id, applied_at, channel,
           CASE WHEN lower(CAST(income AS VARCHAR)) LIKE '%nan' THEN NULL ELSE income END AS income,
           CASE WHEN lower(CAST(dti AS VARCHAR)) LIKE '%nan' THEN NULL ELSE dti END AS dti,
           CASE WHEN lower(CAST(bureau_score AS VARCHAR)) LIKE '%nan' THEN NULL ELSE bureau_score END AS bureau_score,
           CASE WHEN lower(CAST(tenure AS VARCHAR)) LIKE '%nan' THEN NULL ELSE tenure END AS tenure,
           CASE WHEN lower(CAST(amount AS VARCHAR)) LIKE '%nan' THEN NULL ELSE amount END AS amount,
           defaulted
    FROM (SELECT DISTINCT * FROM applications)
"""

CURRENT_PAYMENTS_SQL = """
    SELECT payment_id, loan_id, paid_on, paid, days_late, channel, loaded_at, memo
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY payment_id
            ORDER BY loaded_at DESC, loan_id DESC NULLS LAST, paid_on DESC NULLS LAST,
                     paid DESC NULLS LAST, days_late DESC NULLS LAST,
                     channel DESC NULLS LAST, memo DESC NULLS LAST) AS _rn
        FROM repayments)
    WHERE _rn = 1
"""

LATEST_SCORES_SQL = """
    SELECT score_id, application_id, model_name, scored_at, pd
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY application_id, model_name
            ORDER BY scored_at DESC, score_id DESC) AS _rn
        FROM score_log)
    WHERE _rn = 1
"""

CURRENT_SERIES_SQL = """
    SELECT series_id, region_code, indicator, period, value, revision, published_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY series_id, period
            ORDER BY revision DESC, published_at DESC, value DESC NULLS LAST,
                     region_code DESC NULLS LAST, indicator DESC NULLS LAST) AS _rn
        FROM macro_series)
    WHERE _rn = 1 AND value IS NOT NULL
"""
