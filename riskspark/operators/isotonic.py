"""Monotone calibration curves by isotonic regression.

Rows are first summed per distinct score, which leaves the least-squares
solution unchanged and makes a score that many rows share one weighted point.
MLlib pools neighbours that violate the order within partitions, then across
them.  For 0/1 outcomes the curve has far fewer steps than there are rows.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_isotonic(df: DataFrame, score: str, label: str) -> IsotonicRegressionModel:
    """The never-falling curve of ``label`` over ``score`` with the least squared
    error.  Between two fitted scores it is a straight line, beyond them flat."""
    points = df.groupBy(score).agg(F.avg(label).alias("_mean"), F.count(label).cast("double").alias("_n"))
    return IsotonicRegression(featuresCol=score, labelCol="_mean", weightCol="_n").fit(points)


def curve_points(model: IsotonicRegressionModel) -> list[tuple[float, float]]:
    """(score, value) at the ends of every step."""
    return list(zip(model.boundaries.toArray().tolist(), model.predictions.toArray().tolist()))
