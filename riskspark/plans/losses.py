"""What defaulted loans really cost."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskspark.functions.columns import nan_to_null
from riskspark.operators.scorecard import LGD
from riskspark.plans.common import CURRENT_PAYMENTS_SQL, output_dir, write_table
from riskspark.sources.tables import read_current_payments, read_table

DEFAULT_DAYS = 90
WORKOUT_DAYS = 730


def realised_lgd(spark: SparkSession, source_dir: str, as_of: str = "2026-09-30", target_dir: str | None = None) -> DataFrame:
    """Exposure, recoveries and loss given default of every loan whose workout is over.

    A loan defaults on the day it is first 90 days late, which a later payment
    reveals: that payment is itself a recovery.  What is paid from then on for 730
    days counts as recovered.  Writes the loans, and per product the loss over the
    exposure beside the loss rate that provisioning assumes."""
    out = output_dir(spark, "realised_lgd", target_dir)
    late = F.when(F.col("days_late") >= DEFAULT_DAYS, F.date_sub("paid_on", (F.col("days_late") - DEFAULT_DAYS).cast("int")))
    # one row per loan and day, so that a loan with very many payments stays small
    daily = read_current_payments(spark, source_dir).groupBy("loan_id", "paid_on").agg(F.min(late).alias("_late"), F.sum(nan_to_null("paid")).alias("_paid"))
    days = daily.withColumn("defaulted_on", F.min("_late").over(Window.partitionBy("loan_id"))).where(
        F.date_add("defaulted_on", WORKOUT_DAYS) <= F.lit(_dt.date.fromisoformat(as_of)))
    before = F.col("paid_on") < F.col("defaulted_on")
    sums = days.groupBy("loan_id", "defaulted_on").agg(
        F.sum(F.when(before, F.col("_paid"))).alias("_before"),
        F.sum(F.when(~before & (F.col("paid_on") <= F.date_add("defaulted_on", WORKOUT_DAYS)), F.col("_paid"))).alias("_after"))
    loans = read_table(spark, source_dir, "loan_accounts").select("loan_id", "product", nan_to_null("principal").alias("principal"))
    ead = F.when(F.col("principal").isNotNull(), F.greatest(F.col("principal") - F.coalesce("_before", F.lit(0.0)), F.lit(0.0)))
    lost = loans.join(sums, "loan_id").select("loan_id", "product", "defaulted_on", ead.alias("ead"), F.coalesce("_after", F.lit(0.0)).alias("recovered"))
    lgd = F.when(F.col("ead") > 0, F.greatest(1 - F.col("recovered") / F.col("ead"), F.lit(0.0)))
    lost = write_table(lost.withColumn("lgd", lgd), f"{out}/loans")
    per_product = lost.groupBy("product").agg(F.count("*").alias("loans"), F.sum("ead").alias("ead"), F.sum(F.col("lgd") * F.col("ead")).alias("loss"))
    write_table(per_product.withColumns({"lgd": F.try_divide("loss", "ead"), "assumed_lgd": F.lit(LGD)}), f"{out}/products")
    return lost


REALISED_LGD_SQL = f"""
WITH p AS (SELECT loan_id, paid_on, days_late, CASE WHEN NOT isnan(paid) THEN paid END AS paid FROM ({CURRENT_PAYMENTS_SQL})),
d AS (SELECT loan_id, min(paid_on - CAST(days_late - 90 AS INTEGER)) AS defaulted_on FROM p WHERE days_late >= 90 GROUP BY loan_id),
s AS (SELECT loan_id, defaulted_on, coalesce(sum(paid) FILTER (WHERE paid_on < defaulted_on), 0) AS earlier,
             coalesce(sum(paid) FILTER (WHERE paid_on BETWEEN defaulted_on AND defaulted_on + 730), 0) AS recovered
      FROM p JOIN d USING (loan_id) WHERE defaulted_on + 730 <= DATE '2026-09-30' GROUP BY ALL),
e AS (SELECT loan_id, product, defaulted_on, CASE WHEN NOT isnan(principal) THEN greatest(principal - earlier, 0) END AS ead, recovered
      FROM s JOIN loan_accounts USING (loan_id))
SELECT *, CASE WHEN ead > 0 THEN greatest(1 - recovered / ead, 0) END AS lgd FROM e
"""
