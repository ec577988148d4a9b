"""Reproducible splits and samples keyed by a hash of (seed, tag, key).

``rand(seed)`` changes with partitioning; a hash of the row key does not, so
every split here is the same at 1 or 1,000 partitions and in any row order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.functions.columns import keyed_uniform
from riskspark.operators.ranking import uniform_rank, written


def class_counts(df: DataFrame, label: str) -> dict:
    return {r[label]: r["count"] for r in df.groupBy(label).count().collect()}


def largest_remainder(total: int, sizes: dict) -> dict:
    """Share ``total`` between classes in proportion to ``sizes``; each share
    is the floor or the ceiling of its exact quota."""
    n = sum(sizes.values())
    if n == 0:
        return {k: 0 for k in sizes}
    base = {k: total * v // n for k, v in sizes.items()}
    left = total - sum(base.values())
    order = sorted(sizes, key=lambda k: (-(total * sizes[k] % n), str(k)))
    for k in order[:left]:
        base[k] += 1
    return base


#: Bits of a keyed uniform that each pass over the rows settles, and rows few enough to sort.
PASS_BITS, FEW = 12, 10_000


def smallest(df: DataFrame, u: str, key: str, label: str, ranks: dict) -> F.Column:
    """Whether a row is among the ``ranks[class]`` smallest of its ``label`` class by
    (``u``, ``key``), for uniforms ``u`` in (0, 1) and unique keys.

    Nothing is sorted or shuffled but counts: each pass counts rows by further bits
    of ``u`` within the range that holds the last row wanted, until few are left."""
    left = {c: (rank, 0) for c, rank in ranks.items() if rank > 0}
    chosen, bits = F.lit(False), 0
    place = lambda bits: F.floor(F.col(u) * float(2**bits)).cast("long")
    within = lambda c, at, bits: F.col(label).eqNullSafe(F.lit(c)) & (place(bits) == at)
    while left:
        near = reduce(or_, [within(c, at, bits) for c, (_, at) in left.items()])
        bits += PASS_BITS
        counts: dict = {}
        for r in df.where(near).groupBy(label, place(bits).alias("_at")).count().collect():
            counts.setdefault(r[label], []).append((r["_at"], r["count"]))
        for c, (rank, _) in list(left.items()):
            for at, n in sorted(counts[c]):
                if rank <= n:
                    break
                rank -= n
            left[c] = rank, at
            if n <= FEW or bits + PASS_BITS > 52:
                last = df.where(within(c, at, bits)).select(u, key).orderBy(u, key).offset(rank - 1).first()
                smaller = (F.col(u) < last[u]) | ((F.col(u) == last[u]) & (F.col(key) <= last[key]))
                chosen = chosen | (F.col(label).eqNullSafe(F.lit(c)) & smaller)
                del left[c]
    return chosen


def stratified_split(df: DataFrame, key: str, label: str, test_size: float = 0.3, seed: int = 42,
                     name: str = "split") -> DataFrame:
    """Exact-size, class-preserving train/test split of rows with unique keys.

    The test part has ceil(test_size x n) rows, shared between the classes by
    largest remainder; within a class the rows with the smallest keyed
    uniforms go to test.  ``df`` is run once and written.
    """
    drawn = written(df.withColumn("_u", keyed_uniform(seed, "split", key)), "drawn")
    sizes = class_counts(drawn, label)
    quota = largest_remainder(math.ceil(Fraction(str(test_size)) * sum(sizes.values())), sizes)
    test = smallest(drawn, "_u", key, label, quota)
    return drawn.withColumn(name, F.when(test, F.lit("test")).otherwise(F.lit("train"))).drop("_u")


def bernoulli_split(df: DataFrame, keys: Sequence[str], train: float = 0.8, seed: int = 42,
                    name: str = "split") -> DataFrame:
    """Independent draw per row: 'train' when the keyed uniform is <= train."""
    u = keyed_uniform(seed, "split", *keys)
    return df.withColumn(name, F.when(u <= F.lit(float(train)), F.lit("train")).otherwise(F.lit("test")))


def undersample(df: DataFrame, key: str, label: str, ratio: int = 2, seed: int = 42) -> DataFrame:
    """All positives plus exactly ``ratio`` x as many negatives, drawn without
    replacement by keyed uniform.  Fails when there are too few negatives."""
    drawn = written(df.withColumn("_u", keyed_uniform(seed, "undersample", key)), "drawn")
    sizes = class_counts(drawn, label)
    pos, neg = sizes.get(1, 0), sizes.get(0, 0)
    need = ratio * pos
    if neg < need:
        raise ValueError(f"undersample needs {need} negatives but only {neg} exist")
    return drawn.where((F.col(label) == 1) | smallest(drawn, "_u", key, label, {0: need})).drop("_u")


def seeded_positions(df: DataFrame, key: str, seed: int = 42, name: str = "position") -> DataFrame:
    """A seeded random permutation: position 1..n for each row."""
    withu = df.withColumn("_u", keyed_uniform(seed, "shuffle", key))
    return uniform_rank(withu, "_u", key, name=name).drop("_u")


def class_weights(df: DataFrame, label: str) -> DataFrame:
    """Per class 0 and 1: rows, the balanced weight n / (2 x rows) and the
    positive-ratio weight (negatives / positives for class 1, 1 for class 0).
    A class with no rows gets NULL weights."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    stats = counts.agg(
        F.sum("rows").alias("_n"),
        F.sum(F.when(F.col(label) == 1, F.col("rows"))).alias("_pos"),
        F.sum(F.when(F.col(label) == 0, F.col("rows"))).alias("_neg"),
    )
    classes = stats.select(F.explode(F.array(F.lit(0), F.lit(1))).alias(label), "_n", "_pos", "_neg")
    joined = classes.join(counts, label, "left")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("long")
    has = rows > 0
    return joined.select(
        F.col(label).cast("int").alias(label),
        rows.alias("rows"),
        F.when(has, F.col("_n") / (F.lit(2.0) * rows)).alias("balanced"),
        F.when(has & (F.col(label) == 1), F.coalesce("_neg", F.lit(0)) / F.col("_pos"))
        .when(has, F.lit(1.0))
        .alias("positive_ratio"),
    )


def weight_column(label: str, weights: dict) -> F.Column:
    w = F.lit(1.0)
    for cls, v in weights.items():
        w = F.when(F.col(label) == cls, F.lit(float(v))).otherwise(w)
    return w
