"""Screening, recalibration, reserves and behaviour scores against plain versions."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskspark.operators.curves import fit_logistic
from riskspark.operators.isotonic import fit_isotonic
from riskspark.operators.metrics import discrimination
from riskspark.plans import applicants, behaviour, curves, recalibration, reserves
from riskspark.sources.schemas import FEATURES
from tests.conftest import ODD, SF
from tests.oracle import assert_matches


def _auc(values, labels):
    pos, neg = values[labels == 1], values[labels == 0]
    d = pos[:, None] - neg[None, :]
    return (np.sum(d > 0) + 0.5 * np.sum(d == 0)) / d.size


def test_feature_screening_matches_plain_regressions(spark):
    got = {r.feature: r for r in applicants.feature_screening(spark, ODD).collect()}
    apps = applicants.development_applications(spark, ODD).select(*FEATURES, "defaulted").toPandas().astype(float)
    complete = apps[list(FEATURES)].dropna().to_numpy()
    for i, f in enumerate(FEATURES):
        has = apps[apps[f].notna()]
        assert got[f].missing_share == pytest.approx(apps[f].isna().mean())
        assert got[f].gini == pytest.approx(2 * _auc(has[f].to_numpy(), has["defaulted"].to_numpy()) - 1)
        x = np.column_stack([np.ones(len(complete)), np.delete(complete, i, axis=1)])
        x[:, 1:] /= x[:, 1:].std(axis=0)
        rest = complete[:, i] - x @ np.linalg.lstsq(x, complete[:, i], rcond=None)[0]
        assert got[f].vif == pytest.approx(complete[:, i].var() / rest.var(), rel=1e-8)


def test_variance_inflation_of_constant_and_collinear_columns(spark):
    rows = [(float(i), float(i * i), 7.0, 2.0 * i - i * i) for i in range(9)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    some = applicants.variance_inflation(df, ["a", "b", "c"])
    assert some["c"] is None and some["a"] == pytest.approx(some["b"]) and some["a"] > 1
    assert set(applicants.variance_inflation(df, ["a", "b", "d"]).values()) == {None}
    assert applicants.variance_inflation(df.limit(0), ["a", "b"]) == {"a": None, "b": None}


def test_curve_covariance_matches_numeric_derivatives(spark):
    fits = {r.series_id: r for r in curves.growth_curve_fit(spark, SF).collect()}
    points = curves.scaled_series(spark, SF).select("series_id", "x_scaled", "y_scaled").toPandas()
    for r in curves.growth_curve_covariance(spark, SF).collect():
        own = points[points.series_id == r.series_id]
        x, b, h = own.x_scaled.to_numpy(), np.array([fits[r.series_id].b1, fits[r.series_id].b2]), 1e-6

        def f(p):
            return 1 / (1 + np.exp(p[0] * (x - p[1])))

        jac = np.column_stack([(f(b + h * e) - f(b - h * e)) / (2 * h) for e in np.eye(2)])
        want = np.sum((own.y_scaled - f(b)) ** 2) / (len(x) - 2) * np.linalg.inv(jac.T @ jac)
        assert r.points == len(x)
        assert [r.var_b1, r.var_b2, r.cov_b1_b2] == pytest.approx([want[0, 0], want[1, 1], want[0, 1]], rel=1e-4)


def test_curves_without_a_minimum_have_no_covariance(spark):
    shapes = {"flat": [1.0] * 8, "step": [0.0] * 4 + [1.0] * 4, "short": [0.2, 1.0], "grows": [0.1, 0.2, 0.3, 0.5, 0.7, 0.8, 0.9, 1.0]}
    rows = [(name, i / (len(ys) - 1), y) for name, ys in shapes.items() for i, y in enumerate(ys)]
    fits = fit_logistic(spark.createDataFrame(rows, "name string, x_scaled double, y_scaled double"), ["name"]).collect()
    assert {r.name for r in fits if r.var_b1 is not None} == {"grows"}


def _pooled(pairs):
    """Isotonic values per distinct score by pooling neighbours one at a time."""
    table = pd.DataFrame(pairs, columns=["x", "y"]).groupby("x").y.agg(["sum", "count"])
    blocks = []
    for x, (s, n) in zip(table.index, table.to_numpy()):
        blocks.append([s, n, [x]])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] >= blocks[-1][0] / blocks[-1][1]:
            s, n, xs = blocks.pop()
            blocks[-1] = [blocks[-1][0] + s, blocks[-1][1] + n, blocks[-1][2] + xs]
    return {x: s / n for s, n, xs in blocks for x in xs}


def test_isotonic_curve_matches_pooling_by_hand(spark):
    rng = np.random.default_rng(5)
    x = np.round(rng.random(600), 2)
    pairs = list(zip(x.tolist(), (rng.random(600) < x).astype(int).tolist()))
    df = spark.createDataFrame(pairs, "pd double, y int").repartition(7)
    got = fit_isotonic(df, "pd", "y").transform(df).select("pd", "prediction").distinct().collect()
    want = _pooled(pairs)
    assert {r.pd: pytest.approx(r.prediction) for r in got} == want


def test_recalibrated_scores_keep_their_order_and_meet_the_default_rate(spark):
    got = recalibration.pd_recalibration(spark, ODD).toPandas()
    assert not got.duplicated(["application_id", "model_name"]).any() and got.pd.notna().all()
    outcomes = applicants.matured(applicants.distinct_applications(spark, ODD)).select("application_id", "defaulted").toPandas()
    for _, own in got.groupby("model_name"):
        assert own.sort_values(["pd", "calibrated_pd"]).calibrated_pd.is_monotonic_increasing
        known = own.merge(outcomes, on="application_id")
        assert known.calibrated_pd.mean() == pytest.approx(known.defaulted.mean())


@pytest.mark.parametrize("base", [SF, ODD], ids=["sf0.01", "odd"])
def test_loan_book_reserves_match_sql(spark, base, tmp_path):
    assert_matches(reserves.loan_book_reserves(spark, base, target_dir=str(tmp_path)), base, reserves.LOAN_BOOK_RESERVES_SQL)
    total = spark.read.parquet(f"{tmp_path}/summary").first()
    assert total.reserve_pct == pytest.approx(100 * total.reserve / total.balance) and total.balance_without_pd > 0


def test_behaviour_scores_rank_defaults_and_ignore_later_payments(spark, tmp_path):
    scored = behaviour.behavioural_pd_model(spark, SF)
    assert discrimination(scored, "pd", "target").first().gini >= 0.40
    for name in ("loan_accounts", "repayments"):
        table = spark.read.parquet(f"{SF}/{name}.parquet")
        (table if name == "loan_accounts" else table.where("paid_on <= '2025-06-30'")).write.parquet(f"{tmp_path}/{name}.parquet")
    known = behaviour.behavioural_pd_model(spark, str(tmp_path))
    both = scored.join(known.withColumnRenamed("pd", "again"), "loan_id")
    assert both.count() == scored.count() == known.count()
    assert both.where(F.abs(F.col("pd") - F.col("again")) > 1e-9).count() == 0
