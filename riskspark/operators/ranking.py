"""Ranks and running totals in a table that Spark keeps in order over many partitions.

A window over a whole group runs in one task.  Here the rows are dealt out by
ranges of (group, order column) and written with the number of their partition.
Windows run within (group, partition), and a small table with a row for each of
these supplies what lies in the partitions before.  A group of any size is split
wherever a partition is full, and the plan is the same for all sizes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskspark.session import run_dir

PART = "_part"
TASK_ROWS = 500_000


def join_groups(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where NULL equals NULL; the keys come from ``left``."""
    renamed = right.withColumnsRenamed({k: f"_r_{k}" for k in keys})
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys], F.lit(True))
    return left.join(renamed, same, how).drop(*[f"_r_{k}" for k in keys])


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below the shared folder and read back."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def parts_of(df: DataFrame) -> int:
    """The number of partitions in which each holds some ``TASK_ROWS`` rows of ``df``.

    Partitions chosen by their bytes hold ever more rows the better these compress,
    and a task sorts rows, not bytes.  Counting a stored table reads no column."""
    rows, cores = df.count(), df.sparkSession.sparkContext.defaultParallelism
    return max(1, math.ceil(rows / TASK_ROWS), min(cores, rows // 20_000))


def in_order(df: DataFrame, by: Sequence[str], order: Sequence[str], parts: int | None = None) -> DataFrame:
    """``df`` written in ranges of (``by``, ``order``), with the range number in
    ``PART``.  ``parts`` defaults to what the session and adaptive execution choose."""
    columns = [F.col(c) for c in [*by, *order]]
    ranged = df.repartitionByRange(parts, *columns) if parts else df.repartitionByRange(*columns)
    return written(ranged.withColumn(PART, F.spark_partition_id()), "ordered")


def uniform_rank(df: DataFrame, u: str, tie: str, by: Sequence[str] = (), name: str = "rank", parts: int | None = None) -> DataFrame:
    """1-based rank of each row by (``u``, ``tie``) within ``by``."""
    by = list(by)
    ranked = in_order(df, by, [u, tie], parts).withColumn("_rn", F.row_number().over(Window.partitionBy(*by, PART).orderBy(u, tie)))
    sizes = ranked.groupBy(*by, PART).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*by).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*by, PART, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_off"))
    joined = join_groups(ranked, offsets, [*by, PART])
    return joined.withColumn(name, (F.col("_off") + F.col("_rn")).cast("long")).drop(PART, "_rn", "_off")


def running_sums(df: DataFrame, order: str, sums: Sequence[str], by: Sequence[str] = (), suffix: str = "_cum", parts: int | None = None) -> DataFrame:
    """Inclusive running sums of ``sums`` in ascending ``order`` within ``by``.

    ``order`` must be unique within ``by`` (for example, one row per distinct
    score).  Each column ``c`` gets ``c<suffix>``.
    """
    by = list(by)
    ordered = in_order(df, by, [order], parts)
    totals = ordered.groupBy(*by, PART).agg(*[F.sum(c).alias(f"_t_{c}") for c in sums])
    before = Window.partitionBy(*by).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, PART, *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in sums])
    inner = Window.partitionBy(*by, PART).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    scanned = ordered.withColumns({f"_i_{c}": F.sum(c).over(inner) for c in sums})
    joined = join_groups(scanned, offsets, [*by, PART])
    out = joined.withColumns({f"{c}{suffix}": F.col(f"_o_{c}") + F.col(f"_i_{c}") for c in sums})
    return out.drop(PART, *[f"_o_{c}" for c in sums], *[f"_i_{c}" for c in sums])
