"""Recalibration of production scores to the defaults that were observed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.functions.columns import nan_to_null
from riskspark.operators.isotonic import curve_points, fit_isotonic
from riskspark.plans.common import output_dir, write_table
from riskspark.sources.tables import distinct_applications, read_latest_scores


def pd_recalibration(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Every current score with the default rate that its model's curve gives it.

    Each model's curve is fitted on its scores of matured applications and never
    falls, so the order of scores stays.  A model without such scores gets NULL.
    Writes the curves and the recalibrated scores."""
    out = output_dir(spark, "pd_recalibration", target_dir)
    outcomes = distinct_applications(spark, source_dir, where=F.col("defaulted").isNotNull())
    scores = read_latest_scores(spark, source_dir, non_null=False).withColumn("pd", nan_to_null("pd")).where("pd IS NOT NULL")
    scores = write_table(
        scores.join(outcomes.select("application_id", "defaulted"), "application_id", "left").select(
            "application_id", "model_name", "pd", "defaulted"), f"{out}/current_scores")
    fitted = scores.where(F.col("defaulted").isNotNull())
    has_outcomes = {r[0]: r[1] for r in scores.groupBy("model_name").agg(F.count("defaulted")).collect()}  # a row per production model
    curves = []
    result = scores.where(F.lit(False)).withColumn("calibrated_pd", F.lit(None).cast("double"))
    for name, n in sorted(has_outcomes.items()):
        own = scores.where(F.col("model_name") == name)
        if n:
            model = fit_isotonic(fitted.where(F.col("model_name") == name), "pd", "defaulted")
            curves += [(name, *point) for point in curve_points(model)]
            own = model.setPredictionCol("calibrated_pd").transform(own)
        else:
            own = own.withColumn("calibrated_pd", F.lit(None).cast("double"))
        result = result.unionByName(own)
    write_table(spark.createDataFrame(curves, "model_name string, pd double, calibrated_pd double"), f"{out}/curves")
    return write_table(result.select("application_id", "model_name", "pd", "calibrated_pd"), f"{out}/scores")
