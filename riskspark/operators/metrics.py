"""Discrimination metrics of scores against 0/1 labels, per group.

Scores are first reduced to one row per (group, distinct score) with positive
and negative counts.  Running totals over that table (bucketed, so no single
task holds a whole model) give every ROC point, the AUC with ties counted
half, and the KS statistic compared as exact integers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.operators.ranking import join_groups, running_sums

_EXACT = "decimal(38,0)"


def score_counts(df: DataFrame, score: str, label: str, by: Sequence[str]) -> DataFrame:
    by = list(by)
    return df.groupBy(*by, F.col(score).alias("_t")).agg(
        F.count_if(F.col(label) == 1).alias("_pos"),
        F.count_if(F.col(label) == 0).alias("_neg"),
    )


def _with_totals(counts: DataFrame, by: list[str]) -> DataFrame:
    cum = running_sums(counts, "_t", ["_pos", "_neg"], by=by)
    totals = cum.groupBy(*by).agg(F.max("_pos_cum").alias("_P"), F.max("_neg_cum").alias("_N"))  # from the stored table, not the scores again
    if by:
        return join_groups(cum, totals, by)
    row = totals.first()
    return cum.withColumns({"_P": F.lit(row["_P"] or 0), "_N": F.lit(row["_N"] or 0)})


def roc_points(df: DataFrame, score: str, label: str, by: Sequence[str] = ()) -> DataFrame:
    """One row per group and distinct score t (rows with score >= t count as
    positive), plus an origin row with NULL threshold.  Rates are NULL when a
    group lacks a class."""
    by = list(by)
    c = _with_totals(score_counts(df, score, label, by), by)
    tp = F.col("_P") - (F.col("_pos_cum") - F.col("_pos"))
    fp = F.col("_N") - (F.col("_neg_cum") - F.col("_neg"))
    points = c.select(*by, F.col("_t").alias("threshold"), tp.cast("long").alias("tp"),
                      fp.cast("long").alias("fp"), "_P", "_N")
    origin = c.groupBy(*by).agg(F.max("_P").alias("_P"), F.max("_N").alias("_N")).select(
        *by, F.lit(None).cast("double").alias("threshold"), F.lit(0).cast("long").alias("tp"),
        F.lit(0).cast("long").alias("fp"), "_P", "_N",
    )
    both = (F.col("_P") > 0) & (F.col("_N") > 0)
    tpr = F.when(both, F.col("tp") / F.col("_P"))
    fpr = F.when(both, F.col("fp") / F.col("_N"))
    return points.unionByName(origin).select(
        *by, "threshold", "tp", "fp", tpr.alias("tpr"), fpr.alias("fpr"), (tpr - fpr).alias("gap")
    )


def discrimination(df: DataFrame, score: str, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Per group: rows, positives, AUC (ties half), Gini, KS and the highest
    threshold attaining KS.  Metrics are NULL when a group lacks a class."""
    return discrimination_of_counts(score_counts(df, score, label, by), by)


def discrimination_of_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``discrimination`` from one row per group and distinct score: the score
    ``_t`` and its numbers of positives ``_pos`` and negatives ``_neg``."""
    by = list(by)
    c = _with_totals(counts, by)
    above = F.col("_P") - F.col("_pos_cum")
    num = (F.col("_neg").cast(_EXACT) * (F.lit(2) * above + F.col("_pos")).cast(_EXACT))
    tp = F.col("_P") - (F.col("_pos_cum") - F.col("_pos"))
    fp = F.col("_N") - (F.col("_neg_cum") - F.col("_neg"))
    gap = tp.cast(_EXACT) * F.col("_N").cast(_EXACT) - fp.cast(_EXACT) * F.col("_P").cast(_EXACT)
    agg = c.groupBy(*by).agg(
        F.sum(F.col("_pos") + F.col("_neg")).alias("rows"),
        F.max("_P").alias("positives"),
        F.max("_N").alias("_N"),
        F.sum(num).alias("_num"),
        F.max(F.struct(gap.alias("gap"), F.col("_t").alias("t"))).alias("_ks"),
    )
    both = (F.col("positives") > 0) & (F.col("_N") > 0)
    pn = F.col("positives").cast("double") * F.col("_N").cast("double")
    auc = F.when(both, F.col("_num").cast("double") / (F.lit(2.0) * pn))
    return agg.select(
        *by,
        F.col("rows").cast("long").alias("rows"),
        F.col("positives").cast("long").alias("positives"),
        auc.alias("auc"),
        (F.lit(2.0) * auc - F.lit(1.0)).alias("gini"),
        F.when(both, F.col("_ks.gap").cast("double") / pn).alias("ks"),
        F.when(both, F.col("_ks.t")).alias("ks_threshold"),
    )


def binned_auc(df: DataFrame, score: str, label: str, by: Sequence[str] = (), bins: int = 1 << 16,
               largest: float = 30.0) -> DataFrame:
    """AUC from probabilities whose log-odds are rounded down to ``bins`` equal-width
    bins on [-largest, largest], so that very small ones are told apart as well.

    Pairs in different bins are ordered exactly; pairs within one bin count
    half, so the error is at most half the share of positive-negative pairs
    that share a bin.  The state is one row per group and occupied bin.
    """
    by = list(by)
    p = F.col(score)
    odds = F.when(p <= 0, F.lit(-largest)).when(p >= 1, F.lit(largest)).otherwise(F.log(p) - F.log1p(-p))
    b = F.least(F.greatest(F.floor((odds + largest) * (bins / (2 * largest))), F.lit(0)), F.lit(bins - 1))
    binned = df.withColumn("_bin", b.cast("double"))
    out = discrimination(binned, "_bin", label, by)
    return out.select(*by, "rows", F.col("auc").alias("auc_approx"), F.col("gini").alias("gini_approx"))


def confusion(df: DataFrame, score: str, label: str, cutoff: float = 0.5, by: Sequence[str] = ()) -> DataFrame:
    """Counts at a cutoff (predicted 1 when the score is strictly above it),
    with precision and recall, NULL when the divisor is 0."""
    by = list(by)
    pred = F.col(score) > F.lit(float(cutoff))
    y = F.col(label) == 1
    agg = df.groupBy(*by).agg(
        F.count_if(pred & y).alias("tp"),
        F.count_if(pred & ~y).alias("fp"),
        F.count_if(~pred & ~y).alias("tn"),
        F.count_if(~pred & y).alias("fn"),
    )
    return agg.select(
        *by, "tp", "fp", "tn", "fn",
        F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double")).alias("precision"),
        F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fn")).cast("double")).alias("recall"),
    )


def gini_tier(gini: str = "gini") -> F.Column:
    g = F.col(gini)
    return F.when(g < 0.25, F.lit("weak")).when(g < 0.40, F.lit("fair")).when(g.isNotNull(), F.lit("good"))


def stability_status(degradation: str = "degradation_pct") -> F.Column:
    d = F.col(degradation)
    return F.when(d < 10, F.lit("robust")).when(d < 20, F.lit("monitor")).when(d.isNotNull(), F.lit("unstable"))
