"""Per-reading array jobs over the temperature and code arrays.

Each is a narrow projection of ``reading_arrays``: no shuffle, and the scan
reads only the id and the array columns it uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskspark.functions import arrays as A
from riskspark.sources.tables import read_table


def _readings(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "reading_arrays")


def reading_celsius(spark: SparkSession, source_dir: str) -> DataFrame:
    """Celsius arrays, element by element, rounded to 2 decimals."""
    return _readings(spark, source_dir).select("reading_id", A.fahrenheit_to_celsius("temps_f").alias("temps_c"))


READING_CELSIUS_SQL = """
SELECT reading_id, list_transform(temps_f, lambda x: round_even(5.0 * (x - 32.0) / 9.0 * 100.0, 0) / 100.0)
       AS temps_c
FROM reading_arrays
"""


def reading_shift(spark: SparkSession, source_dir: str, offset: float = 10.0) -> DataFrame:
    """Every temperature plus a constant."""
    return _readings(spark, source_dir).select("reading_id", A.array_add("temps_f", float(offset)).alias("shifted"))


READING_SHIFT_SQL = """
SELECT reading_id, list_transform(temps_f, lambda x: x + 10.0) AS shifted FROM reading_arrays
"""


def reading_pick_and_slice(spark: SparkSession, source_dir: str, index: int = -1, start: int = 0,
                           stop: int = 3) -> DataFrame:
    """One element by zero-based index (negative from the end) and a
    half-open slice of each temperature array."""
    return _readings(spark, source_dir).select(
        "reading_id",
        A.array_at("temps_f", index).alias("picked"),
        A.array_slice("temps_f", start, stop).alias("sliced"),
    )


READING_PICK_AND_SLICE_SQL = """
SELECT reading_id,
       CASE WHEN len(temps_f) >= 1 THEN temps_f[len(temps_f)] END AS picked,
       temps_f[1:3] AS sliced
FROM reading_arrays
"""


def reading_reverse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Temperature and code arrays in reverse order."""
    return _readings(spark, source_dir).select(
        "reading_id",
        A.array_reverse("temps_f").alias("temps_reversed"),
        A.array_reverse("codes").alias("codes_reversed"),
    )


READING_REVERSE_SQL = """
SELECT reading_id, list_reverse(temps_f) AS temps_reversed, list_reverse(codes) AS codes_reversed
FROM reading_arrays
"""


def reading_code_union(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sorted distinct union of the current and previous codes."""
    return _readings(spark, source_dir).select(
        "reading_id", A.sorted_union("codes", "previous_codes").alias("code_union")
    )


READING_CODE_UNION_SQL = """
SELECT reading_id,
       list_sort(list_distinct(list_concat(coalesce(codes, []::BIGINT[]),
                                           coalesce(previous_codes, []::BIGINT[])))) AS code_union
FROM reading_arrays
"""


def reading_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, sum, mean and maximum of the non-null temperatures."""
    return _readings(spark, source_dir).select(
        "reading_id",
        A.non_null_count("temps_f").alias("n"),
        A.array_sum("temps_f").alias("total"),
        A.array_mean("temps_f").alias("mean"),
        A.array_max("temps_f").alias("max_f"),
    )


READING_STATS_SQL = """
WITH t AS (SELECT reading_id, list_filter(coalesce(temps_f, []::DOUBLE[]), lambda x: x IS NOT NULL) AS v
           FROM reading_arrays)
SELECT reading_id, CAST(len(v) AS INTEGER) AS n,
       CASE WHEN len(v) > 0 THEN list_reduce(v, lambda a, b: a + b) END AS total,
       CASE WHEN len(v) > 0 THEN list_reduce(v, lambda a, b: a + b) / len(v) END AS mean,
       list_max(v) AS max_f
FROM t
"""
