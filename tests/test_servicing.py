import datetime as dt

import pytest

from riskspark.plans import servicing as S
from riskspark.sources.schemas import SCHEMAS
from tests.conftest import ODD, SF
from tests.oracle import assert_matches

CASES = [
    (S.vintage_report, S.VINTAGE_REPORT_SQL),
    (S.vintage_by_product, S.VINTAGE_BY_PRODUCT_SQL),
    (S.vintage_segments, S.VINTAGE_SEGMENTS_SQL),
    (S.worst_recent_delay, S.WORST_RECENT_DELAY_SQL),
    (S.payment_history_peers, S.PAYMENT_HISTORY_PEERS_SQL),
    (S.payment_delinquency_status, S.PAYMENT_DELINQUENCY_STATUS_SQL),
    (S.behavioural_features, S.BEHAVIOURAL_FEATURES_SQL),
    (S.customer_exposure_summary, S.CUSTOMER_EXPOSURE_SUMMARY_SQL),
    (S.repayment_quality_report, S.REPAYMENT_QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("base", [SF, ODD], ids=["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, base, job, sql):
    assert_matches(job(spark, base), base, sql)


@pytest.fixture(scope="module")
def book(spark, tmp_path_factory):
    """Two loans: payments out of order, on one day, corrected, without a delay and before their time."""
    base = str(tmp_path_factory.mktemp("book"))
    loans = [(1, 1, None, dt.date(2025, 1, 1), 20000.0, "p", 12, "b", "active"), (2, 2, None, dt.date(2025, 1, 1), 10000.0, "p", 12, "b", "active")]
    paid = [(11, 1, 4, 0), (12, 1, 3, 45), (13, 1, 4, 7), (14, 1, 5, None), (15, 1, 6, -2), (16, 1, 1, 12), (21, 2, 4, 3), (31, 3, 4, 3)]
    rows = [(k, loan, dt.date(2026, month, 1), 1.0, late, "app", dt.datetime(2026, 7, 1), None) for k, loan, month, late in paid]
    rows += [rows[0], (13, 1, dt.date(2026, 4, 1), 1.0, 30, "app", dt.datetime(2026, 7, 2), None)]
    spark.createDataFrame(loans, SCHEMAS["loan_accounts"]).write.parquet(f"{base}/loan_accounts.parquet")
    spark.createDataFrame(rows, SCHEMAS["repayments"]).write.parquet(f"{base}/repayments.parquet")
    return base


def test_history_goes_through_a_loans_payments_in_order(spark, book):
    found = {r.payment_id: (r.payment_number, r.max_late_so_far, r.avg_late_2) for r in S.payment_history(spark, book).collect()}
    assert found == {16: (1, 12, 12.0), 12: (2, 45, 28.5), 11: (3, 45, 22.5), 13: (4, 45, 15.0), 14: (5, 45, 30.0), 15: (6, 45, -2.0),
                     21: (1, 3, 3.0), 31: (1, 3, 3.0)}


def test_recent_status_of_payments_on_large_loans(spark, book):
    found = [(r.payment_id, r.status) for r in S.recent_payment_status(spark, book).collect()]
    assert found[0] == (12, "critical") and sorted(found) == [(11, "current"), (12, "critical"), (13, "early"), (14, "critical"), (15, "critical")]


def test_stored_loan_months_are_joined_where_they_lie(spark, book, tmp_path, capsys):
    loans, months = map(spark.table, S.store_loan_months(spark, book, str(tmp_path), buckets=4))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        loans.join(months, "loan_id", "left").explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Exchange" not in plan
