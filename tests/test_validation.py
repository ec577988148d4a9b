import math

import pytest
from pyspark.sql import functions as F

from riskspark.operators.metrics import discrimination, roc_points
from riskspark.plans import validation as V
from tests.conftest import ODD, SF
from tests.oracle import assert_matches

CASES = [
    (V.roc_curve, V.ROC_CURVE_SQL),
    (V.discrimination_metrics, V.DISCRIMINATION_METRICS_SQL),
    (V.validation_report, V.VALIDATION_REPORT_SQL),
    (V.confusion_matrix, V.CONFUSION_MATRIX_SQL),
    (V.gini_by_channel, V.GINI_BY_CHANNEL_SQL),
    (V.champion_selection, V.CHAMPION_SELECTION_SQL),
    (V.oot_backtest, V.OOT_BACKTEST_SQL),
    (V.score_psi, V.SCORE_PSI_SQL),
    (V.feature_psi, V.FEATURE_PSI_SQL),
    (V.feature_psi_monthly, V.FEATURE_PSI_MONTHLY_SQL),
    (V.monitoring_report, V.MONITORING_REPORT_SQL),
    (V.pd_histogram, V.PD_HISTOGRAM_SQL),
    (V.score_deciles, V.SCORE_DECILES_SQL),
]


@pytest.mark.parametrize("base", [SF, ODD], ids=["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, base, job, sql):
    assert_matches(job(spark, base), base, sql)


def test_small_auc_ks_example(spark):
    df = spark.createDataFrame([(0.1, 0), (0.4, 0), (0.35, 1), (0.8, 1)], "s double, y int")
    m = discrimination(df, "s", "y").first()
    assert math.isclose(m.auc, 0.75) and math.isclose(m.gini, 0.5)
    assert math.isclose(m.ks, 0.5) and m.ks_threshold == 0.8
    pts = roc_points(df, "s", "y").orderBy(F.desc_nulls_first("threshold")).collect()
    assert pts[0].threshold is None and pts[0].tpr == 0.0
    assert [p.tp for p in pts] == [0, 1, 1, 2, 2]


def test_auc_unchanged_by_increasing_transform(spark):
    rows = V.evaluation_rows(spark, SF)
    a = discrimination(rows, "pd", "defaulted", by=["model_name"]).orderBy("model_name").collect()
    b = discrimination(rows.withColumn("pd", F.exp(F.col("pd") * 3)), "pd", "defaulted",
                       by=["model_name"]).orderBy("model_name").collect()
    for x, y in zip(a, b):
        assert math.isclose(x.auc, y.auc, abs_tol=1e-12) and math.isclose(x.ks, y.ks, abs_tol=1e-12)


def test_approx_auc_within_tolerance(spark):
    exact = {r.model_name: r.auc for r in V.discrimination_metrics(spark, SF).collect()}
    approx = V.approx_auc(spark, SF).collect()
    assert {r.model_name for r in approx} == set(exact)
    for r in approx:
        assert abs(r.auc_approx - exact[r.model_name]) <= 0.005
        assert math.isclose(r.gini_approx, 2 * r.auc_approx - 1)


def test_approx_deciles_rank_error(spark):
    scores = V.latest_model_scores(spark, SF).filter("pd IS NOT NULL")
    approx = V.approx_score_deciles(spark, SF).collect()
    vals = {}
    for r in scores.collect():
        vals.setdefault(r.model_name, []).append(r.pd)
    by_model = {}
    for r in approx:
        v = sorted(vals[r.model_name])
        n = len(v)
        lo = sum(1 for x in v if x < r.edge)
        hi = sum(1 for x in v if x <= r.edge)
        target = r.q * n / 10
        assert lo - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1
        by_model.setdefault(r.model_name, []).append((r.q, r.edge))
    for edges in by_model.values():
        e = [x for _, x in sorted(edges)]
        assert e == sorted(e)


def test_sketches_of_months_tell_the_drift(spark, tmp_path):
    found = {(r.model_name, r.month): r for r in V.score_drift_sketches(spark, SF, str(tmp_path)).collect()}
    exact = {(r.model_name, r.month): r for r in V.monitoring_report(spark, SF).collect()}
    assert set(found) == set(exact)
    for key, r in found.items():
        assert r.rows == exact[key].rows and r.psi_approx == pytest.approx(exact[key].psi, abs=0.03), key
    # months that were stored apart give the same as all at once
    stored = spark.read.parquet(f"{tmp_path}/sketches")
    apart = V.drift_of_sketches(stored.where("month < '2026-01'").unionByName(stored.where("month >= '2026-01'")))
    assert {(r.model_name, r.month): r.rows for r in apart.collect()} == {k: r.rows for k, r in found.items()}
