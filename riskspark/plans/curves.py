"""Growth-curve jobs over the current macro series points: scaling, curve
values, least-squares fits, hold-out accuracy and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.functions.columns import keyed_uniform
from riskspark.operators.curves import fit_logistic, logistic_curve, scale_series
from riskspark.operators.long_curves import fit_long_series
from riskspark.operators.ranking import running_sums, written
from riskspark.plans.common import CURRENT_SERIES_SQL, output_dir, write_table
from riskspark.sources.tables import read_current_payments, read_current_series, read_table

SPLIT_SEED = 42
TRAIN_SHARE = 0.8


def scaled_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return scale_series(read_current_series(spark, source_dir), ["series_id"])


def series_scaling(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per series: periods mapped to [0, 1], values divided by the maximum,
    with the scalers on every row."""
    return scaled_series(spark, source_dir).select(
        "series_id", "period", "x_scaled", "y_scaled", "period_min", "period_max", "value_max")


_SCALED_SQL = f"""
    SELECT *, CASE WHEN period_max > period_min
                   THEN CAST(period - period_min AS DOUBLE) / (period_max - period_min) END AS x_scaled,
              CASE WHEN value_max <> 0 THEN value / value_max END AS y_scaled
    FROM (SELECT *, min(period) OVER s AS period_min, max(period) OVER s AS period_max,
                 max(value) OVER s AS value_max
          FROM ({CURRENT_SERIES_SQL}) WINDOW s AS (PARTITION BY series_id))
"""

SERIES_SCALING_SQL = f"""
SELECT series_id, period, x_scaled, y_scaled, period_min, period_max, value_max FROM ({_SCALED_SQL})
"""


def curve_values(spark: SparkSession, source_dir: str, b1: float = -5.0, b2: float = 0.5) -> DataFrame:
    """The logistic curve with given parameters at every scaled point."""
    return scaled_series(spark, source_dir).select(
        "series_id", "period", "x_scaled", logistic_curve("x_scaled", b1, b2).alias("fitted"))


CURVE_VALUES_SQL = f"""
SELECT series_id, period, x_scaled, 1.0 / (1.0 + exp(-5.0 * (x_scaled - 0.5))) AS fitted FROM ({_SCALED_SQL})
"""


def growth_curve_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares logistic fit of every scaled series on all its points."""
    fits = fit_logistic(scaled_series(spark, source_dir), ["series_id"])
    return fits.select("series_id", "points", "b1", "b2", "sse", "converged", "iterations")


def growth_curve_covariance(spark: SparkSession, source_dir: str) -> DataFrame:
    """How sure the fitted parameters are: their variances and covariance.  NULL
    with fewer than 3 points, without a positive value, or without a minimum."""
    scaled = scaled_series(spark, source_dir)
    usable = scaled.withColumn("y_scaled", F.when(F.col("value_max") > 0, F.col("y_scaled")))
    fits = fit_logistic(usable, ["series_id"]).drop("points")
    sizes = scaled.groupBy("series_id").agg(F.count(F.lit(1)).alias("points"))
    return sizes.join(fits, "series_id").select("series_id", "points", "var_b1", "var_b2", "cov_b1_b2")


def split_flag(seed: int = SPLIT_SEED, share: float = TRAIN_SHARE):
    """True for training points: the keyed uniform of (series, period) is at most ``share``."""
    return keyed_uniform(seed, "split", "series_id", "period") <= F.lit(float(share))


def holdout_fits(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """(scaled points, fits on the seeded training share with test metrics)."""
    scaled = scaled_series(spark, source_dir)
    return scaled, fit_logistic(scaled, ["series_id"], train=split_flag())


def curve_fit_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hold-out MAE, MSE and R squared of the curve fitted on 80% of each series."""
    return _measured(holdout_fits(spark, source_dir)[1])


def _measured(fits: DataFrame) -> DataFrame:
    return fits.filter((F.col("points") >= 3) & (F.col("test_points") >= 1)).select(
        "series_id", F.col("points").alias("train_points"), "test_points", "mae", "mse", "r2")


def forecast(fits: DataFrame, scalers: DataFrame, horizon: int = 5) -> DataFrame:
    """Curve values at the next ``horizon`` periods after each series' last,
    scaled with the stored scalers and returned in original units."""
    base = fits.filter(F.col("b1").isNotNull()).join(scalers, "series_id", "inner")
    ahead = base.withColumn("period", F.explode(F.sequence(F.col("period_max") + 1, F.col("period_max") + horizon)))
    span = (F.col("period_max") - F.col("period_min")).cast("double")
    x = (F.col("period") - F.col("period_min")).cast("double") / span
    return ahead.select(
        "series_id", "period", (F.col("value_max") * logistic_curve(x, F.col("b1"), F.col("b2"))).alias("forecast"))


def growth_curve_forecast(spark: SparkSession, source_dir: str, horizon: int = 5,
                          target_dir: str | None = None) -> DataFrame:
    """Whole curve job: current points, scaling, seeded split, fit, hold-out
    metrics and a forecast of the next periods; writes the parameters, the
    metrics and the forecast as three tables."""
    out = output_dir(spark, "growth_curve_forecast", target_dir)
    scaled, fits = holdout_fits(spark, source_dir)
    fits = write_table(fits, f"{out}/fits")
    write_table(_measured(fits), f"{out}/metrics")
    scalers = scaled.select("series_id", "period_min", "period_max", "value_max").distinct()
    return write_table(forecast(fits, scalers, horizon), f"{out}/forecast")


def repayment_curve_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """How fast each product's loans are paid back: a growth curve through all payments.

    A payment's point is its loan's age in days and the share of the principal paid
    by then.  Both are scaled per product, age to [0, 1] and share by its maximum.
    ``midpoint_days`` is the age at which half of the curve's height is reached."""
    loans = read_table(spark, source_dir, "loan_accounts").where(~F.isnan("principal") & (F.col("principal") > 0)).select("loan_id", "product", "opened_on", "principal")
    paid = read_current_payments(spark, source_dir).where(F.col("paid").isNotNull() & ~F.isnan("paid")).select(
        "loan_id", "paid_on", "paid", F.struct("paid_on", "payment_id").alias("_at"))
    so_far = running_sums(paid, "_at", ["paid"], by=["loan_id"])
    points = written(so_far.join(loans, "loan_id").select(
        "product", F.datediff("paid_on", "opened_on").alias("age"), (F.col("paid_cum") / F.col("principal")).alias("share")), "repayment_points")
    ranges = points.groupBy("product").agg(F.count("*").alias("points"), F.min("age").alias("_first"), F.max("age").alias("_last"), F.max("share").alias("_top"))
    span = (F.col("_last") - F.col("_first")).cast("double")
    scaled = points.join(F.broadcast(ranges), "product").where((span > 0) & (F.col("_top") > 0)).select(  # one row for each product
        "product", ((F.col("age") - F.col("_first")) / span).alias("x"), (F.col("share") / F.col("_top")).alias("y"))
    fitted = fit_long_series(scaled, "product", "x", "y").drop("points")
    return ranges.join(fitted, "product", "left").select("product", "points", "b1", "b2", "sse", (F.col("_first") + F.col("b2") * span).alias("midpoint_days"))
