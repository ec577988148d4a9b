"""Latest-version selection.

Raw deliveries hold exact copies and later corrections of the same record.
Picking the greatest version per key is one aggregation of a struct: the
shuffle moves one partial maximum per key and map task instead of every row,
and no window sort over the whole table is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row greatest by ``order``, then by the other
    columns in table order, NULLs lowest.  Exact copies collapse on the way.
    """
    keys = list(keys)
    order = list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    version = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_latest")
    return (
        df.groupBy(*keys)
        .agg(version)
        .select(*[F.col(k) for k in keys], *[F.col(f"_latest.{c}").alias(c) for c in order + rest])
        .select(*df.columns)
    )
