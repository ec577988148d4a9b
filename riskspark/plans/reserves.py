"""Reserves of the live loan book: balance, default probability, expected loss."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.functions.columns import nan_to_null, utc_instant
from riskspark.operators.boosting import BoostParams
from riskspark.operators.scorecard import LGD
from riskspark.plans.applicants import development_applications
from riskspark.plans.common import CURRENT_PAYMENTS_SQL, output_dir, write_table
from riskspark.plans.models import MONOTONE, fit_monotone, score_nodes
from riskspark.plans.provisioning import PORTFOLIO_MODEL
from riskspark.sources.schemas import FEATURES
from riskspark.sources.tables import distinct_applications, latest_scores, read_current_payments, read_table


def loan_book_reserves(spark: SparkSession, source_dir: str, as_of: str = "2026-06-30", model: str = PORTFOLIO_MODEL,
                       lgd: float = LGD, target_dir: str | None = None) -> DataFrame:
    """Outstanding balance, latest PD and expected loss of every active loan at
    the end of ``as_of`` (UTC).

    The balance is the principal less what was paid by then, at least 0.  Loans
    without a score keep a row with NULL ``pd`` and ``el``.  Writes the loans and
    a one-row summary, which also states the balance that has no probability."""
    out = output_dir(spark, "loan_book_reserves", target_dir)
    day = _dt.date.fromisoformat(as_of)
    loans = read_table(spark, source_dir, "loan_accounts").where((F.col("status") == "active") & (F.col("opened_on") <= F.lit(day)))
    paid = read_current_payments(spark, source_dir).where(F.col("paid_on") <= F.lit(day)).groupBy("loan_id").agg(
        F.sum(nan_to_null("paid")).alias("_paid"))
    issued = read_table(spark, source_dir, "score_log").where(
        (F.col("model_name") == model) & (F.col("scored_at") < utc_instant((day + _dt.timedelta(days=1)).isoformat())))
    scores = latest_scores(issued).select("application_id", nan_to_null("pd").alias("pd"))
    principal = nan_to_null("principal")
    balance = F.when(principal.isNotNull(), F.greatest(principal - F.coalesce("_paid", F.lit(0.0)), F.lit(0.0)))
    reserves = loans.join(paid, "loan_id", "left").join(scores, "application_id", "left").select(
        "loan_id", "product", balance.alias("balance"), "pd").withColumn("el", F.col("pd") * F.lit(float(lgd)) * F.col("balance"))
    reserves = write_table(reserves, f"{out}/loans")
    summary = reserves.agg(
        F.sum("balance").alias("balance"), F.sum("el").alias("reserve"),
        F.sum(F.when(F.col("pd").isNull(), F.col("balance"))).alias("balance_without_pd"))
    write_table(summary.withColumn("reserve_pct", F.try_divide(F.col("reserve") * 100.0, F.col("balance"))), f"{out}/summary")
    return reserves


LOAN_BOOK_RESERVES_SQL = f"""
WITH paid AS (
    SELECT loan_id, sum(paid) FILTER (WHERE NOT isnan(paid)) AS paid FROM ({CURRENT_PAYMENTS_SQL})
    WHERE paid_on <= DATE '2026-06-30' GROUP BY loan_id),
s AS (
    SELECT application_id, arg_max(struct_pack(pd := pd), (scored_at, score_id)).pd AS pd FROM score_log
    WHERE model_name = 'pd_gbt_v3' AND scored_at < TIMESTAMPTZ '2026-07-01 00:00:00+00' GROUP BY application_id),
b AS (
    SELECT l.loan_id, l.product,
           CASE WHEN NOT isnan(l.principal) THEN greatest(l.principal - coalesce(paid.paid, 0), 0) END AS balance,
           CASE WHEN NOT isnan(s.pd) THEN s.pd END AS pd
    FROM loan_accounts l LEFT JOIN paid USING (loan_id) LEFT JOIN s ON s.application_id = l.application_id
    WHERE l.status = 'active' AND l.opened_on <= DATE '2026-06-30')
SELECT loan_id, product, balance, pd, pd * 0.45 * balance AS el FROM b
"""


#: How a stress changes an applicant's features.
STRESS = {"income": -1000.0, "dti": 0.05, "bureau_score": -20.0}


def reserves_stress_test(spark: SparkSession, source_dir: str, target_dir: str | None = None, params: BoostParams = MONOTONE, lgd: float = LGD) -> DataFrame:
    """Expected losses of all applications as they are, and after a downturn that
    costs every applicant income and bureau score and adds debt.

    The model's directions are fixed, so a worse applicant never scores better and
    the stressed loss is never the smaller one.  Missing features stay missing.
    Writes the model, the stressed portfolio and the total reserves of both."""
    out = output_dir(spark, "reserves_stress_test", target_dir)
    nodes = write_table(fit_monotone(development_applications(spark, source_dir), params), f"{out}/model")
    apps = write_table(distinct_applications(spark, source_dir).select("application_id", *FEATURES), f"{out}/applicants")
    worse = apps.withColumns({f: F.col(f) + F.lit(change) for f, change in STRESS.items()})
    base = score_nodes(nodes, apps, "monotone_booster", ["application_id", "amount"]).withColumnRenamed("pd", "pd_base")
    stressed = score_nodes(nodes, worse, "monotone_booster").withColumnRenamed("pd", "pd_stress")
    loss = lambda pd: F.col(pd) * F.lit(float(lgd)) * F.col("amount")
    both = write_table(base.join(stressed, "application_id").select(
        "application_id", "pd_base", "pd_stress", loss("pd_base").alias("el_base"), loss("pd_stress").alias("el_stress")), f"{out}/portfolio")
    totals = both.agg(F.sum("el_base").alias("reserve_base"), F.sum("el_stress").alias("reserve_stress"))
    write_table(totals.withColumn("increase_pct", F.try_divide(F.col("reserve_stress") * 100.0, F.col("reserve_base")) - 100.0), f"{out}/summary")
    return both
