"""Count and percentage of rows per value of a column."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskspark.functions.columns import round_half_even


def distribution(df: DataFrame, column: str, digits: int = 2) -> DataFrame:
    """(value, count, pct) per non-null value, ordered by value; pct is the
    share of non-null rows x 100, rounded half to even.  The aggregate has one
    row per distinct value, so the total is taken over that small table."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy(F.lit(0)))
    return counts.select(column, "count", round_half_even(F.col("count") * F.lit(100.0) / total, digits).alias("pct")) \
        .orderBy(column)
