"""Readers with declared schemas and the shared cleaning steps.

Each job starts from one of these views, so that the meaning of "distinct
applications", "current payments", "latest score" and "current series point"
is written down once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.functions.columns import nan_to_null
from riskspark.operators.dedup import latest_by
from riskspark.operators.ranking import parts_of
from riskspark.sources.schemas import FEATURES, SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


# ------------------------------------------------------------ applications

def clean_applications(raw: DataFrame) -> DataFrame:
    """One row per application_id with NaN features read as NULL.

    Rows sharing an application_id are re-sent copies, so the key alone
    decides what is a duplicate; that keeps the shuffle key narrow.
    """
    out = raw.dropDuplicates(["application_id"])
    return out.withColumns({f: nan_to_null(f) for f in FEATURES})


def distinct_applications(spark: SparkSession, base_dir: str, where: Column | None = None) -> DataFrame:
    """Distinct applications, optionally only those matching ``where``.

    Rows that share an application_id are identical copies, so filtering
    before the deduplication keeps the same rows; the filter then reaches
    the Parquet scan, where row groups outside an applied_at range are
    skipped (the table is sorted by applied_at)."""
    raw = read_table(spark, base_dir, "applications")
    if where is not None:
        raw = raw.filter(where)
    return clean_applications(raw)


# ---------------------------------------------------------------- payments

REPAYMENT_VERSION_ORDER = ("loaded_at",)


def current_payments(raw: DataFrame) -> DataFrame:
    """Latest version of each payment: greatest loaded_at, then the remaining
    columns in table order with NULLs lowest.  Exact re-deliveries collapse."""
    return latest_by(raw, ["payment_id"], REPAYMENT_VERSION_ORDER)


def read_current_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current version of each payment, without ``channel`` and ``memo``.

    These two are the last to settle ties between versions, so no other column
    depends on them, and neither scan nor shuffle carries free text.  Versions are
    compared in sorted rows, so these are dealt out first, evenly by their number."""
    raw = read_table(spark, base_dir, "repayments").drop("channel", "memo")
    return current_payments(raw.repartition(parts_of(raw), "payment_id"))


# ------------------------------------------------------------------ scores

def latest_scores(raw: DataFrame) -> DataFrame:
    """Latest row per (application_id, model_name): greatest scored_at, then
    the larger score_id.  The pd may be NULL (a failed scoring)."""
    return latest_by(raw, ["application_id", "model_name"], ["scored_at", "score_id"])


def read_latest_scores(spark: SparkSession, base_dir: str, model: str | None = None,
                       non_null: bool = True) -> DataFrame:
    scores = read_table(spark, base_dir, "score_log")
    if model is not None:
        scores = scores.filter(F.col("model_name") == model)
    out = latest_scores(scores)
    if non_null:
        out = out.filter(F.col("pd").isNotNull())
    return out


# ------------------------------------------------------------------ series

def current_series(raw: DataFrame) -> DataFrame:
    """Current point per (series_id, period): highest revision, then latest
    published_at, then the larger value with NULLs lowest.  Points whose kept
    value is NULL are dropped."""
    kept = latest_by(raw, ["series_id", "period"], ["revision", "published_at", "value"])
    return kept.filter(F.col("value").isNotNull())


def read_current_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_series(read_table(spark, base_dir, "macro_series"))
