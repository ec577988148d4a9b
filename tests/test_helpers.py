from riskspark.operators.distribution import distribution
from riskspark.plans import servicing as S
from riskspark.sources.sql import query, table
from tests.conftest import SF


def test_table_query_and_distribution(spark):
    # a four-loan example book
    loans = table(spark, [(1, "2025-01-15", 101, 50000.0), (2, "2025-01-20", 102, 30000.0),
                          (3, "2025-02-10", 103, 45000.0), (4, "2025-02-25", 104, 60000.0)],
                  "loan_id long, opened_on string, customer_id long, principal double")
    got = query(spark, "WITH m AS (SELECT substr(opened_on, 1, 7) AS cohort FROM book) "
                       "SELECT cohort, count(*) AS n FROM m GROUP BY cohort ORDER BY cohort", book=loans).collect()
    assert [(r.cohort, r.n) for r in got] == [("2025-01", 2), ("2025-02", 2)]
    d = distribution(loans.selectExpr("substr(opened_on, 1, 7) AS cohort"), "cohort").collect()
    assert [(r.cohort, r["count"], r.pct) for r in d] == [("2025-01", 2, 50.0), ("2025-02", 2, 50.0)]


def test_approximate_vintage_within_bounds(spark):
    exact = {(r.cohort, r.age): r for r in S.vintage_report(spark, SF).collect()}
    approx = S.vintage_report_approx(spark, SF).collect()
    assert {(r.cohort, r.age) for r in approx} == set(exact)
    for r in approx:
        e = exact[(r.cohort, r.age)]
        assert r.late == e.late
        if e.loans < 100:
            assert r.loans_approx == e.loans
        else:
            assert abs(r.loans_approx - e.loans) <= 0.05 * e.loans
