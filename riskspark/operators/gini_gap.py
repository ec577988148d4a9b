"""Whether the Gini gap of two scores on the same rows is more than chance.

DeLong's variance of two correlated AUCs (DeLong, DeLong and Clarke-Pearson,
1988) comes from placements: a positive's placement is the share of negatives
with lower scores, a negative's the share of positives with higher ones, ties
half.  Placements are read off running counts per distinct score, twice as large
and as whole numbers, so all sums are exact and no pair of rows is ever formed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.operators.ranking import join_groups, running_sums, written

EXACT = "decimal(38,0)"


def gini_gap(df: DataFrame, score_a: str, score_b: str, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Per group: rows, gini_a, gini_b, gap, its standard error se and z = gap / se.

    ``label`` is 1 or 0.  Ginis and gap are NULL without both classes, ``se`` with
    fewer than two rows of a class, and ``z`` where ``se`` is NULL or 0."""
    by = list(by)
    cells = df.groupBy(*by, F.col(score_a).alias("_a"), F.col(score_b).alias("_b")).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg"))
    cells = written(cells, "score_pairs")
    sides = cells.select(*by, "_pos", "_neg", F.explode(F.array(
        F.struct(F.lit("a").alias("side"), F.col("_a").alias("t")), F.struct(F.lit("b").alias("side"), F.col("_b").alias("t")))).alias("_x"))
    counts = sides.groupBy(*by, F.col("_x.side").alias("_side"), F.col("_x.t").alias("_t")).agg(F.sum("_pos").alias("_pos"), F.sum("_neg").alias("_neg"))
    cum = running_sums(counts, "_t", ["_pos", "_neg"], by=[*by, "_side"])
    for side in ("a", "b"):
        # twice the negatives below, and less twice the positives above but for a constant
        places = cum.where(F.col("_side") == side).select(
            *by, F.col("_t").alias(f"_{side}"), (2 * F.col("_neg_cum") - F.col("_neg")).alias(f"_below_{side}"), (2 * F.col("_pos_cum") - F.col("_pos")).alias(f"_upto_{side}"))
        cells = join_groups(cells, places, [*by, f"_{side}"])
    pos_gap, neg_gap = (F.col("_below_a") - F.col("_below_b")).cast(EXACT), (F.col("_upto_b") - F.col("_upto_a")).cast(EXACT)

    def total(value):
        return F.sum(value).cast(EXACT)

    sums = cells.groupBy(*by).agg(
        F.sum("_pos").alias("_P"), F.sum("_neg").alias("_N"), total(F.col("_pos") * F.col("_below_a")).alias("_ua"), total(F.col("_pos") * F.col("_below_b")).alias("_ub"),
        total(F.col("_pos") * pos_gap).alias("_dp"), total(F.col("_pos") * pos_gap * pos_gap).alias("_dp2"),
        total(F.col("_neg") * neg_gap).alias("_dn"), total(F.col("_neg") * neg_gap * neg_gap).alias("_dn2"))
    p, n = F.col("_P").cast("double"), F.col("_N").cast("double")

    def mean_variance(size, other, first, second):  # variance of the mean placement difference
        spread = F.col(size).cast(EXACT) * F.col(second) - F.col(first) * F.col(first)
        count = F.col(size).cast("double")
        return spread.cast("double") / (count * count * (count - 1) * 4 * other * other)

    both, enough = (F.col("_P") > 0) & (F.col("_N") > 0), (F.col("_P") > 1) & (F.col("_N") > 1)
    se = F.when(enough, 2 * F.sqrt(mean_variance("_P", n, "_dp", "_dp2") + mean_variance("_N", p, "_dn", "_dn2")))
    out = sums.select(*by, (F.col("_P") + F.col("_N")).cast("long").alias("rows"),
                      *[F.when(both, F.col(u).cast("double") / (p * n) - 1).alias(name) for u, name in (("_ua", "gini_a"), ("_ub", "gini_b"))],
                      F.when(both, F.col("_dp").cast("double") / (p * n)).alias("gap"), se.alias("se"))
    return out.withColumn("z", F.when(F.col("se") > 0, F.col("gap") / F.col("se")))
