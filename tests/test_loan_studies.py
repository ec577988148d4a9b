"""Jobs that combine loans, payments, scores and outcomes."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from riskspark.operators.curves import fit_points
from riskspark.operators.gini_gap import gini_gap
from riskspark.operators.long_curves import fit_long_series
from riskspark.operators.metrics import discrimination
from riskspark.plans import behaviour, curves, history, losses, model_gaps, scorecards
from riskspark.sources.schemas import FEATURES, SCHEMAS
from riskspark.sources.tables import distinct_applications
from tests.conftest import ODD, SF, SMALL
from tests.oracle import assert_matches


@pytest.mark.parametrize("base", [SMALL, ODD], ids=["sf0.001", "odd"])
def test_results_match_duckdb_sql(spark, base, tmp_path):
    assert_matches(losses.realised_lgd(spark, base, target_dir=str(tmp_path)), base, losses.REALISED_LGD_SQL)
    assert_matches(history.applicant_history_features(spark, base), base, history.APPLICANT_HISTORY_FEATURES_SQL)
    assert_matches(model_gaps.gini_gap_significance(spark, base), base, model_gaps.GINI_GAP_SIGNIFICANCE_SQL)
    products = spark.read.parquet(f"{tmp_path}/products")
    assert products.where("lgd NOT BETWEEN 0 AND 1").count() == 0


def test_history_takes_the_version_known_at_the_time(spark, tmp_path):
    base, day = str(tmp_path), dt.datetime(2024, 1, 1)
    after = lambda n: day + dt.timedelta(days=n)
    apps = [(n, 1, after(n), "online", 1.0, 0.1, 600.0, 1.0, 10.0, None) for n in (5, 15, 25)]
    rows = {"applications": [*apps, apps[0]], "loan_accounts": [(7, 1, None, dt.date(2023, 1, 1), 100.0, "p", 12, "b", "active")],
            "repayments": [(1, 7, dt.date(2023, 6, 1), 1.0, 90, "app", after(1), None), (1, 7, dt.date(2023, 6, 1), 1.0, 0, "app", after(15), None),
                           (1, 7, dt.date(2023, 6, 1), 1.0, 5, "app", after(20), None)]}
    for name, own in rows.items():
        spark.createDataFrame(own, SCHEMAS[name]).write.parquet(f"{base}/{name}.parquet")
    found = {r.application_id: (r.payments, r.late_payments, r.worst_late) for r in history.applicant_history_features(spark, base).collect()}
    assert found == {5: (1, 1, 90), 15: (1, 1, 90), 25: (1, 0, 5)}


def test_standard_error_of_a_gini_gap_is_that_of_resamples(spark):
    rng = np.random.default_rng(2)
    y = rng.random(600) < 0.3
    a = np.round(rng.normal(y, 1.0), 1)
    b = np.round(0.6 * a + rng.normal(0.3 * y, 0.8), 1)
    rows = [(float(u), float(v), int(t)) for u, v, t in zip(a, b, y)]
    found = gini_gap(spark.createDataFrame(rows, "a double, b double, y int"), "a", "b", "y").first()

    def gini(s, t):
        order = s[t][:, None] - s[~t][None]
        return 2 * np.mean((order > 0) + 0.5 * (order == 0)) - 1

    assert found.gini_a == pytest.approx(gini(a, y)) and found.gap == pytest.approx(gini(a, y) - gini(b, y))
    gaps = []
    for _ in range(800):
        k = rng.integers(0, 600, 600)
        gaps.append(gini(a[k], y[k]) - gini(b[k], y[k]))
    assert found.se == pytest.approx(np.std(gaps), rel=0.12)


def test_long_series_are_fitted_like_short_ones(spark):
    rng = np.random.default_rng(8)
    made = {"rising": (-7.0, 0.4), "falling": (3.0, 0.7), "steep": (-60.0, 0.2), "flat": (-1.5, 1.4)}
    rows = []
    for name, (b1, b2) in made.items():
        x = np.round(rng.random(500), 2)
        rows += [(name, float(u), float(v)) for u, v in zip(x, 1 / (1 + np.exp(b1 * (x - b2))) + rng.normal(0, 0.05, 500))]
    rows += [("two", 0.0, 0.1), ("two", 1.0, 0.9), ("one place", 0.5, 0.1), ("one place", 0.5, 0.2), ("one place", 0.5, 0.3), ("nulls", None, 1.0)]
    rows += [("step", x / 10, float(x > 5)) for x in range(11)]  # a perfect step is only reached in the limit
    found = {r.s: r for r in fit_long_series(spark.createDataFrame(rows, "s string, x double, y double").repartition(6), "s", "x", "y").collect()}
    for name in made:
        x, y = np.array([r[1:] for r in rows if r[0] == name]).T
        b1, b2, sse, _, _ = fit_points(x, y)
        assert found[name].sse <= sse * (1 + 1e-9) and found[name].points == 500
        assert (found[name].b1, found[name].b2) == pytest.approx((b1, b2), rel=1e-4)
    assert all(found[name].b1 is None for name in ("two", "one place", "step")) and "nulls" not in found


@pytest.mark.parametrize("base", [SF, ODD], ids=["sf0.01", "odd"])
def test_repayment_curves_take_every_payment(spark, base):
    rows = curves.repayment_curve_fit(spark, base).collect()
    loans = spark.read.parquet(f"{base}/loan_accounts.parquet").where("principal > 0 AND NOT isnan(principal)")
    paid = curves.read_current_payments(spark, base).where("paid IS NOT NULL AND NOT isnan(paid)")
    assert {r["product"]: r.points for r in rows} == {r["product"]: r["count"] for r in paid.join(loans, "loan_id").groupBy("product").count().collect()}
    assert all(r.sse >= 0 and math.isfinite(r.midpoint_days) for r in rows if r.b1 is not None) and any(r.b1 for r in rows)


def test_reasons_add_up_to_the_score(spark, tmp_path):
    found = behaviour.loan_reason_codes(spark, SF, target_dir=str(tmp_path))
    total = found.groupBy("loan_id").agg(F.count("*").alias("n"), (F.first("base_value") + F.sum("contribution")).alias("total"), F.first("pd").alias("pd"))
    assert total.where("n != 15").count() == 0
    assert total.where(F.abs(F.col("total") - F.log(F.col("pd") / (1 - F.col("pd")))) > 1e-9).count() == 0
    assert found.select("base_value").distinct().count() == 1
    assert spark.read.parquet(f"{tmp_path}/metrics").first().gini >= 0.40


@pytest.mark.parametrize("base", [SF, ODD], ids=["sf0.01", "odd"])
def test_scorecard_separates_and_adds_up(spark, base, tmp_path):
    card = scorecards.scorecard_development(spark, base, str(tmp_path)).collect()
    apps = distinct_applications(spark, base)
    fitted = apps.where("defaulted IS NOT NULL AND applied_at < TIMESTAMP '2025-01-01 00:00:00'")
    for f in FEATURES:
        own = [r for r in card if r.feature == f]
        assert sum(r.rows for r in own) == fitted.count() and sum(r.defaults for r in own) == fitted.where("defaulted = 1").count()
    points = spark.read.parquet(f"{tmp_path}/application_points")
    assert points.count() == apps.count()
    if card[0].points is not None:
        # at the maximum, the expected and the observed defaults agree in every direction of the fit
        scored = points.join(fitted, "application_id").withColumn("odds", 50 * F.exp((F.col("points") - 600) * math.log(2) / 20))
        sums = scored.agg(F.sum(1 / (1 + F.col("odds"))).alias("expected"), F.sum("defaulted").alias("seen")).first()
        assert sums.expected == pytest.approx(sums.seen, rel=1e-6)
        assert discrimination(scored.withColumn("risk", -F.col("points")), "risk", "defaulted").first().gini > 0.4


def test_scorecard_needs_a_unique_finite_maximum():
    x, good, bad = np.array([[0.0], [1.0]]), np.array([3.0, 1.0]), np.array([1.0, 3.0])
    assert scorecards.fit_grouped_logistic(x, good, bad) == pytest.approx([math.log(3), -2 * math.log(3)])
    assert scorecards.fit_grouped_logistic(x, np.array([3.0, 0.0]), np.array([0.0, 3.0])) is None
    assert scorecards.fit_grouped_logistic(np.hstack([x, x]), good, bad) is None
