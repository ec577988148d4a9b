"""Default probabilities of running loans from how they have been paid."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskspark.functions.columns import months_on_book, nan_to_null
from riskspark.operators.boosting import BoostParams, train_monotone_booster
from riskspark.operators.classifiers import predict_pd, train_gbt
from riskspark.operators.metrics import discrimination
from riskspark.operators.ranking import written
from riskspark.operators.treeshap import attributions_wide, contributions_array, load_trees
from riskspark.plans.common import output_dir, write_table
from riskspark.plans.servicing import LATE_DAYS, payment_sequences, stored_delays
from riskspark.sources.tables import read_current_payments, read_table

DEFAULT_DAYS = 90
BEHAVIOUR = ("payments", "worst_late", "worst_late_last_3", "last_late", "mean_late", "late_share", "days_since_payment",
             "months_on_book", "principal", "term_months")


def _features(loans: DataFrame, sequences: DataFrame, day: _dt.date) -> DataFrame:
    """What was known of each loan opened by ``day``; -1 stands for unknown."""
    known = sequences.where(F.col("paid_on") <= F.lit(day))
    per_loan = known.groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("payments"), F.max("days_late").alias("worst_late"), F.avg("days_late").alias("mean_late"),
        F.avg((F.col("days_late") > LATE_DAYS).cast("double")).alias("late_share"),
        F.max(F.struct("paid_on", "payment_id", F.greatest("days_late", "seq_lag_1", "seq_lag_2").alias("worst"),
                       "days_late")).alias("_last"))
    opened = loans.where(F.col("opened_on") <= F.lit(day)).join(per_loan, "loan_id", "left")
    described = opened.withColumns({
        "worst_late_last_3": F.col("_last.worst"), "last_late": F.col("_last.days_late"),
        "days_since_payment": F.datediff(F.lit(day), F.col("_last.paid_on")),
        "months_on_book": months_on_book("opened_on", F.lit(day)), "principal": nan_to_null("principal")})
    return described.select("loan_id", *[F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(c) for c in BEHAVIOUR])


def _with_target(features: DataFrame, payments: DataFrame, day: _dt.date) -> DataFrame:
    """Adds ``target``: 1 when a payment of the next 12 months is 90 or more days late."""
    bad = payments.where((F.col("days_late") >= DEFAULT_DAYS) & (F.col("paid_on") > F.lit(day))
                         & (F.col("paid_on") <= F.add_months(F.lit(day), 12))).select("loan_id").distinct()
    return features.join(bad.withColumn("target", F.lit(1)), "loan_id", "left").fillna(0, ["target"])


def behavioural_pd_model(spark: SparkSession, source_dir: str, train_on: str = "2024-06-30", score_on: str = "2025-06-30",
                         target_dir: str | None = None) -> DataFrame:
    """PD of every loan opened by ``score_on``, with or without payments.

    A boosted model learns from all loans at ``train_on``, whose outcomes are
    known 12 months later, and scores what is known at ``score_on``.  Writes both
    feature tables, the model, its Gini and KS and the scored loans."""
    out = output_dir(spark, "behavioural_pd_model", target_dir)
    learn, score = _dt.date.fromisoformat(train_on), _dt.date.fromisoformat(score_on)
    loans = read_table(spark, source_dir, "loan_accounts").select("loan_id", "opened_on", "principal", "term_months")
    payments = stored_delays(spark, source_dir)
    # A payment's place among the earlier ones is the same at both dates, so one scan serves both.
    sequences = payment_sequences(payments.where(F.col("paid_on") <= F.lit(score)), lags=2)
    train = write_table(_with_target(_features(loans, sequences, learn), payments, learn), f"{out}/train")
    current = write_table(_with_target(_features(loans, sequences, score), payments, score), f"{out}/current")
    model = train_gbt(train, BEHAVIOUR, "target", trees=40, depth=3, rate=0.1)
    model.write().overwrite().save(f"{out}/model")
    scored = write_table(predict_pd(model, current, ["loan_id", "target"], BEHAVIOUR), f"{out}/scores")
    write_table(discrimination(scored, "pd", "target").select("rows", "gini", "ks"), f"{out}/metrics")
    return scored


LAST = 6
REASONS = ("principal", "term_months", "months_on_book", *(f"{c}_{k}" for c in ("days_late", "paid") for k in range(1, LAST + 1)))


def _reason_features(loans: DataFrame, payments: DataFrame, day: _dt.date) -> DataFrame:
    """Terms and last payments of each loan opened by ``day``, the latest payment first."""
    newest = Window.partitionBy("loan_id").orderBy(F.desc("paid_on"), F.desc("payment_id"))
    # keeping the first few of a window lets Spark drop the others before the shuffle
    last = payments.where(F.col("paid_on") <= F.lit(day)).withColumn("_k", F.row_number().over(newest)).where(F.col("_k") <= LAST)
    wide = last.groupBy("loan_id").agg(*[F.max(F.when(F.col("_k") == k, F.col(c))).cast("double").alias(f"{c}_{k}") for c in ("days_late", "paid") for k in range(1, LAST + 1)])
    opened = loans.where(F.col("opened_on") <= F.lit(day)).withColumns({
        "principal": nan_to_null("principal"), "term_months": F.col("term_months").cast("double"), "months_on_book": months_on_book("opened_on", F.lit(day)).cast("double")})
    return opened.join(wide, "loan_id", "left").select("loan_id", *REASONS)


def loan_reason_codes(spark: SparkSession, source_dir: str, train_on: str = "2024-06-30", score_on: str = "2025-06-30",
                      target_dir: str | None = None, params: BoostParams = BoostParams(trees=100, depth=4, rate=0.1)) -> DataFrame:
    """What each feature of a loan and its last payments adds to its default score.

    A boosted model learns from all loans at ``train_on`` and is explained for all
    loans at ``score_on``: ``base_value`` and a loan's contributions add up to the
    log-odds of its ``pd``.  Writes the model, the contributions and the Gini."""
    out = output_dir(spark, "loan_reason_codes", target_dir)
    learn, score = _dt.date.fromisoformat(train_on), _dt.date.fromisoformat(score_on)
    loans = read_table(spark, source_dir, "loan_accounts").select("loan_id", "opened_on", "principal", "term_months")
    payments = written(read_current_payments(spark, source_dir).select("loan_id", "payment_id", "paid_on", "days_late", nan_to_null("paid").alias("paid")), "payments")
    train = write_table(_with_target(_reason_features(loans, payments, learn), payments, learn), f"{out}/train")
    current = write_table(_with_target(_reason_features(loans, payments, score), payments, score), f"{out}/current")
    nodes = write_table(train_monotone_booster(train, REASONS, "target", [0] * len(REASONS), params, "loan_behaviour"), f"{out}/model")
    trees, unit = load_trees(nodes, "loan_behaviour", REASONS)
    wide = attributions_wide(current, trees, "loan_id", REASONS, unit).withColumn("pd", 1 / (1 + F.exp(-F.col("output"))))
    wide = write_table(wide, f"{out}/explained")
    scored = wide.select("loan_id", "pd").join(current.select("loan_id", "target"), "loan_id")
    write_table(discrimination(scored, "pd", "target").select("rows", "gini", "ks"), f"{out}/metrics")
    reasons = wide.select("loan_id", F.explode(contributions_array(REASONS)).alias("_c"), "base_value", "pd")
    return write_table(reasons.select("loan_id", "_c.feature", "_c.value", "_c.contribution", "base_value", "pd"), f"{out}/contributions")
