"""What was known of an applicant's earlier loans when an application came in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskspark.functions.columns import utc_date
from riskspark.operators.dedup import latest_by
from riskspark.operators.ranking import written
from riskspark.plans.servicing import LATE_DAYS
from riskspark.sources.tables import distinct_applications, read_table

LAST = 3


def applicant_history_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loans, payments and delays of each applicant as of the application's arrival.

    Each version of a payment holds from the time it is loaded until the next one
    is.  An application therefore meets exactly the version that was known then, and
    nothing loaded later, corrections included, can change its features."""
    apps = distinct_applications(spark, source_dir).select("application_id", "customer_id", "applied_at", utc_date("applied_at").alias("applied_on"))
    loans = read_table(spark, source_dir, "loan_accounts").select("customer_id", "loan_id", "opened_on")
    versions = latest_by(read_table(spark, source_dir, "repayments").drop("channel", "memo"), ["payment_id", "loaded_at"], [])
    versions = versions.withColumn("until", F.lead("loaded_at").over(Window.partitionBy("payment_id").orderBy("loaded_at")))
    earlier = apps.join(loans, "customer_id").where("opened_on < applied_on").select("application_id", "applied_at", "loan_id")
    met = earlier.join(versions, "loan_id").where("loaded_at < applied_at AND (until IS NULL OR until >= applied_at)")
    known = written(met.select("application_id", "payment_id", "paid_on", "days_late"), "known_payments")
    payments = known.groupBy("application_id").agg(
        F.count("*").alias("payments"), F.count_if(F.col("days_late") > LATE_DAYS).alias("late_payments"),
        F.max("days_late").alias("worst_late"), F.max("paid_on").alias("_last"))
    # keeping the first few of a window lets Spark drop the others before the shuffle
    newest = Window.partitionBy("application_id").orderBy(F.desc("paid_on"), F.desc("payment_id"))
    last = known.withColumn("_rn", F.row_number().over(newest)).where(F.col("_rn") <= LAST).groupBy("application_id").agg(F.max("days_late").alias("worst_late_last_3"))
    counts = earlier.groupBy("application_id").agg(F.count("*").alias("loans"))
    found = apps.join(counts, "application_id", "left").join(payments, "application_id", "left").join(last, "application_id", "left")
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    return found.select("application_id", zero("loans"), zero("payments"), zero("late_payments"), "worst_late", "worst_late_last_3",
                        F.datediff("applied_on", "_last").alias("days_since_payment"))


APPLICANT_HISTORY_FEATURES_SQL = """
WITH a AS (SELECT DISTINCT application_id, customer_id, applied_at, CAST(applied_at AT TIME ZONE 'UTC' AS DATE) AS day FROM applications),
l AS (SELECT a.application_id, a.applied_at, a.day, loan_id FROM a JOIN loan_accounts l ON l.customer_id = a.customer_id AND l.opened_on < a.day),
v AS (SELECT l.application_id, l.day, r.payment_id, r.paid_on, r.days_late, r.loaded_at, l.applied_at
      FROM l JOIN repayments r ON r.loan_id = l.loan_id AND r.loaded_at < l.applied_at),
k AS (SELECT DISTINCT application_id, day, payment_id, paid_on, days_late FROM v
      WHERE loaded_at = (SELECT max(loaded_at) FROM repayments r WHERE r.payment_id = v.payment_id AND r.loaded_at < v.applied_at)),
n AS (SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY paid_on DESC, payment_id DESC) AS rn FROM k),
p AS (SELECT application_id, count(*) AS payments, count(*) FILTER (WHERE days_late > 30) AS late_payments, max(days_late) AS worst_late,
             max(days_late) FILTER (WHERE rn <= 3) AS worst_late_last_3, CAST(any_value(day) - max(paid_on) AS INTEGER) AS days_since_payment
      FROM n GROUP BY application_id),
c AS (SELECT application_id, count(*) AS loans FROM l GROUP BY application_id)
SELECT a.application_id, coalesce(loans, 0) AS loans, coalesce(payments, 0) AS payments, coalesce(late_payments, 0) AS late_payments,
       worst_late, worst_late_last_3, days_since_payment
FROM a LEFT JOIN c USING (application_id) LEFT JOIN p USING (application_id)
"""
