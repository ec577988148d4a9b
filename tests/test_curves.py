import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskspark.operators.curves import fit_logistic, fit_points
from riskspark.plans import curves as C
from tests.conftest import ODD, SF
from tests.oracle import assert_matches

CASES = [
    (C.series_scaling, C.SERIES_SCALING_SQL),
    (C.curve_values, C.CURVE_VALUES_SQL),
]


@pytest.mark.parametrize("base", [SF, ODD], ids=["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, base, job, sql):
    assert_matches(job(spark, base), base, sql)


def _grid_min(x, y):
    best = math.inf
    for b1 in np.linspace(-60, 60, 241):
        for b2 in np.linspace(-1.5, 2.5, 161):
            r = y - 1 / (1 + np.exp(np.clip(b1 * (x - b2), -700, 700)))
            best = min(best, float(r @ r))
    return best


def test_recovers_planted_parameters():
    x = np.linspace(0, 1, 40)
    y = 1 / (1 + np.exp(-6.0 * (x - 0.4)))
    b1, b2, sse, ok, _ = fit_points(x, y)
    assert ok and abs(b1 + 6.0) < 1e-6 and abs(b2 - 0.4) < 1e-6 and sse < 1e-20


def test_fits_reach_the_least_squares_minimum(spark):
    scaled = C.scaled_series(spark, SF)
    fits = {r.series_id: r for r in C.growth_curve_fit(spark, SF).collect()}
    pts = {}
    for r in scaled.filter("x_scaled IS NOT NULL AND y_scaled IS NOT NULL").collect():
        pts.setdefault(r.series_id, []).append((r.x_scaled, r.y_scaled))
    checked = 0
    for sid, p in sorted(pts.items())[:25]:
        x, y = np.array([a for a, _ in p]), np.array([b for _, b in p])
        f = fits[sid]
        assert f.points == len(p) and f.converged
        assert f.sse <= _grid_min(x, y) * (1 + 1e-3) + 1e-12
        checked += 1
    assert checked > 0


def test_short_series_get_no_fit(spark):
    df = spark.createDataFrame(
        [(1, 0.0, 0.5), (1, 1.0, 0.9), (2, 0.0, 0.1), (2, 0.5, 0.5), (2, 1.0, 0.9)],
        "series_id long, x_scaled double, y_scaled double")
    got = {r.series_id: r for r in fit_logistic(df, ["series_id"]).collect()}
    assert got[1].b1 is None and got[1].converged is False and got[1].points == 2
    assert got[2].b1 is not None and got[2].points == 3


def test_holdout_metrics_and_forecast(spark):
    metrics = C.curve_fit_metrics(spark, SF).collect()
    assert metrics and all(m.train_points >= 3 and m.test_points >= 1 for m in metrics)
    assert all(m.mae >= 0 and m.mse >= 0 for m in metrics)
    fc = C.growth_curve_forecast(spark, SF)
    scalers = {r.series_id: r for r in C.series_scaling(spark, SF).select(
        "series_id", "period_max", "value_max").distinct().collect()}
    fits = {r.series_id: r for r in C.holdout_fits(spark, SF)[1].collect()}
    rows = fc.collect()
    per = {}
    for r in rows:
        per.setdefault(r.series_id, []).append(r.period)
        s = scalers[r.series_id]
        if fits[r.series_id].b1 < 0 and s.value_max > 0:
            assert r.forecast <= s.value_max + 1e-9
    for sid, periods in per.items():
        assert sorted(periods) == list(range(scalers[sid].period_max + 1, scalers[sid].period_max + 6))
    assert set(per) == {k for k, f in fits.items() if f.b1 is not None}


def test_split_flag_matches_keyed_rule(spark):
    df = spark.createDataFrame([(7, 2001)], "series_id long, period long")
    u = df.select(F.md5(F.lit("42:split:7:2001")).alias("h")).first().h
    want = (int(u[:13], 16) + 0.5) / 2**52 <= 0.8
    assert df.select(C.split_flag().alias("t")).first().t == want
