"""A points scorecard developed from the applications' realised defaults."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.operators.quantiles import exact_quantiles
from riskspark.plans.applicants import DEV_END, feature_values
from riskspark.plans.common import output_dir, write_table
from riskspark.functions.columns import utc_instant
from riskspark.sources.schemas import FEATURES
from riskspark.sources.tables import distinct_applications

BIN_EDGES = [Fraction(k, 5) for k in range(1, 5)]
#: Points at odds of 50 to 1, and points that double the odds.
BASE_POINTS, BASE_ODDS, DOUBLING = 600.0, 50.0, 20.0


def fit_grouped_logistic(x: np.ndarray, good: np.ndarray, bad: np.ndarray) -> np.ndarray | None:
    """Intercept and weights that maximise the likelihood of ``good`` and ``bad``
    counts per row of ``x``; None without a unique finite maximum."""
    x = np.column_stack([np.ones(len(x)), x])
    scale = np.abs(x).max(axis=0) if len(x) else np.zeros(x.shape[1])
    if not np.all(scale > 0) or np.linalg.matrix_rank(x / scale) < x.shape[1] or not good.sum() or not bad.sum():
        return None
    w, n = np.zeros(x.shape[1]), good + bad
    loss = lambda w: float(good @ np.logaddexp(0, -x @ w) + bad @ np.logaddexp(0, x @ w))
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -700, 700)))
        hessian = (x * (n * p * (1 - p))[:, None]).T @ x
        if np.linalg.cond(hessian / np.outer(scale, scale)) > 1e12:
            return None  # the likelihood still rises while the odds go beyond any bound
        step = np.linalg.solve(hessian, x.T @ (good - n * p))
        size = 1.0
        while loss(w + size * step) > loss(w) + 1e-9 and size > 1e-6:
            size /= 2
        w = w + size * step
        if np.max(np.abs(step * scale)) < 1e-10:
            return w
    return None


def scorecard_development(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Points per feature and bin, fitted on matured applications before 2025.

    Features are cut at their quintiles, missing values being a bin of their own.
    The fit sees one row per combination of bins with its counts, of which there are
    few thousand at any number of applications.  Writes the scorecard with the edges
    of its bins and the points of every application, unmatured ones included; a bin
    that no fitted application had is worth as much as an average one."""
    out = output_dir(spark, "scorecard_development", target_dir)
    apps = distinct_applications(spark, source_dir).select("application_id", "applied_at", "defaulted", *FEATURES)
    fitted = (F.col("applied_at") < utc_instant(DEV_END)) & F.col("defaulted").isNotNull()
    found = exact_quantiles(feature_values(apps.where(fitted)), "value", ["feature"], BIN_EDGES).collect()  # four rows a feature
    edges = {f: [r["edge"] for r in sorted(found, key=lambda r: r["q"]) if r["feature"] == f] for f in FEATURES}

    def bin_of(f: str):
        return F.when(F.col(f).isNull(), 0).otherwise(sum(((F.col(f) >= e).cast("int") for e in edges[f]), F.lit(1)))

    binned = write_table(apps.select("application_id", fitted.alias("fitted"), "defaulted", *[bin_of(f).cast("int").alias(f) for f in FEATURES]), f"{out}/bins")
    cells = [r.asDict() for r in binned.where("fitted").groupBy(*FEATURES).agg(F.count("*").alias("rows"), F.sum("defaulted").alias("bad")).collect()]
    all_bad, counts = sum(c["bad"] for c in cells), {}
    all_good = sum(c["rows"] for c in cells) - all_bad
    for c in cells:
        for f in FEATURES:
            rows, bad = counts.get((f, c[f]), (0, 0))
            counts[f, c[f]] = rows + c["rows"], bad + c["bad"]
    woe = {key: math.log((rows - bad + 0.5) / (bad + 0.5)) - math.log((all_good + 0.5) / (all_bad + 0.5)) for key, (rows, bad) in counts.items()}
    bad = np.array([c["bad"] for c in cells], float)
    weights = fit_grouped_logistic(np.array([[woe[f, c[f]] for f in FEATURES] for c in cells]).reshape(-1, len(FEATURES)), np.array([c["rows"] for c in cells], float) - bad, bad)

    def points(f: str, value: float) -> float | None:
        if weights is None:
            return None
        factor = DOUBLING / math.log(2)
        return (BASE_POINTS + factor * (float(weights[0]) - math.log(BASE_ODDS))) / len(FEATURES) + factor * float(weights[1 + FEATURES.index(f)]) * value

    def edge(f: str, k: int) -> float | None:
        return edges[f][k] if 0 <= k < len(edges[f]) else None

    rows = [(f, b, *counts[f, b], woe[f, b], points(f, woe[f, b]), edge(f, b - 2), edge(f, b - 1) if b else None) for f, b in sorted(counts)]
    card = write_table(spark.createDataFrame(rows, "feature string, bin int, rows long, defaults long, woe double, points double, from_value double, below double"), f"{out}/scorecard")

    def points_of(f: str):
        given = [x for b in range(6) for x in (F.lit(b), F.lit(points(f, woe.get((f, b), 0.0))).cast("double"))]
        return F.create_map(*given)[F.col(f)]

    write_table(binned.select("application_id", sum((points_of(f) for f in FEATURES[1:]), points_of(FEATURES[0])).alias("points")), f"{out}/application_points")
    return card.select("feature", "bin", "rows", "defaults", "woe", "points")
