"""Ordered scans within a key that survive one key holding a large share of rows.

A window partitioned by the key sends every row of a key to one task.  When
one loan carries a tenth or a third of all payments that task becomes the
whole job.  Here the rows lie in order over many partitions, the window runs
per (key, partition), and a small table supplies what each part needs from the
parts before it: the row offset, the running maximum and the last few values.
Only keys that lie in several partitions need it.  There are at most two of them
at the ends of each, so every executor gets the whole table and the rows are
neither moved nor sorted again to meet it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskspark.operators.ranking import PART, in_order, join_groups, parts_of


def sequence_scan(df: DataFrame, key: str, date_col: str, tie_col: str, value: str,
                  lags: int = 2, prefix: str = "seq_", parts: int | None = None) -> DataFrame:
    """Per row, within ``key`` ordered by (``date_col``, ``tie_col``):

    - ``<prefix>pos``: 1-based position,
    - ``<prefix>running_max``: largest non-null ``value`` so far,
    - ``<prefix>lag_<i>`` for i in 1..lags: ``value`` i rows back (NULL when
      there is no such row).

    ``tie_col`` must make the order unique within a key.  ``parts`` is the number
    of partitions to keep in order, by default as many as the rows need; ``df`` is
    then counted, so it should be a stored table.
    """
    parts = parts or parts_of(df)
    ordered = in_order(df, [key], [date_col, tie_col], parts)
    order = [F.col(date_col), F.col(tie_col)]
    w = Window.partitionBy(key, PART).orderBy(*order)
    cols = {
        "_rn": F.row_number().over(w),
        "_max_in": F.max(value).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    }
    for i in range(1, lags + 1):
        cols[f"_lag{i}"] = F.lag(value, i).over(w)
    scanned = ordered.repartition(parts, key, PART).withColumns(cols)

    lag_cols = {}
    divided = join_groups(ordered.select(key, PART, date_col, tie_col, value), F.broadcast(_divided_keys(ordered, key)), [key], "left_semi").repartition(parts, key, PART)
    newest = Window.partitionBy(key, PART).orderBy(F.desc(date_col), F.desc(tie_col))
    tails = divided.withColumn("_back", F.row_number().over(newest)).where(F.col("_back") <= lags).groupBy(key, PART).agg(
        F.sort_array(F.collect_list(F.struct((-F.col("_back")).alias("rn"), F.col(value).alias("v")))).alias("_tail"))
    sizes = divided.groupBy(key, PART).agg(F.count(F.lit(1)).alias("_cnt"), F.max(value).alias("_segmax"))
    seg_stats = join_groups(sizes, tails, [key, PART])
    ws = Window.partitionBy(key).orderBy(PART)
    before = ws.rowsBetween(Window.unboundedPreceding, -1)
    prefix_tbl = seg_stats.select(
        key,
        PART,
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"),
        F.max("_segmax").over(before).alias("_pmax"),
        F.flatten(F.collect_list("_tail").over(ws.rowsBetween(-lags, -1))).alias("_ptail"),
    )
    scanned = join_groups(scanned, F.broadcast(prefix_tbl), [key, PART], "left")
    pos = F.col("_rn").cast("long") + F.coalesce(F.col("_off"), F.lit(0))
    running_max = F.greatest(F.col("_max_in"), F.col("_pmax"))
    for i in range(1, lags + 1):
        back = (F.lit(i) - F.col("_rn") + F.lit(1)).cast("int")
        from_prev = F.try_element_at(F.col("_ptail"), -back)["v"]
        lag_cols[i] = F.when(F.col("_rn") > i, F.col(f"_lag{i}")).otherwise(from_prev)

    out = scanned.withColumns(
        {
            f"{prefix}pos": pos,
            f"{prefix}running_max": running_max,
            **{f"{prefix}lag_{i}": c for i, c in lag_cols.items()},
        }
    )
    internal = [c for c in out.columns if c.startswith("_") and c not in df.columns]
    return out.drop(*internal)


def _divided_keys(ordered: DataFrame, key: str) -> DataFrame:
    """The keys whose rows lie in more than one partition: each is the first or the
    last of all its partitions, and NULL comes first."""
    first = F.when(F.count_if(F.col(key).isNull()) == 0, F.min(key))
    ends = ordered.groupBy(PART).agg(F.array_distinct(F.array(first, F.min(key), F.max(key))).alias("_ends"))
    return ends.select(F.explode("_ends").alias(key)).groupBy(key).agg(F.count(F.lit(1)).alias("_parts")).where("_parts > 1").select(key)
