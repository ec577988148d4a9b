import pytest
from riskspark.operators.sampling import class_weights
from riskspark.plans import servicing as S
from riskspark.plans import validation as V
from riskspark.functions.integers import is_digit_string
from riskspark.streaming.upsert import LatestVersions
from tests.conftest import ODD, SF
from tests.oracle import assert_matches


@pytest.mark.parametrize("base", [SF, ODD], ids=["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(S.loan_roll_rates, S.LOAN_ROLL_RATES_SQL), (V.score_calibration, V.SCORE_CALIBRATION_SQL)])
def test_report_matches_sql(spark, base, job, sql):
    assert_matches(job(spark, base), base, sql)


def test_damaged_manifests_of_stream_tables_are_not_taken_for_new_ones(spark, tmp_path):
    rows = spark.createDataFrame([(k, 1) for k in range(50)], "id long, version int")
    table = lambda: LatestVersions(spark, str(tmp_path / "s"), ["id"], ["version"])
    first = table()
    first.commit(first.stage(rows), 0)
    assert table().read().count() == 50
    for manifest in (tmp_path / "s" / "manifest").glob("*.parquet"):
        manifest.write_bytes(b"damaged for the test")
    with pytest.raises(Exception):
        table()
