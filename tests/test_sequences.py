import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from riskspark.operators import ranking
from riskspark.operators.sequences import sequence_scan


@pytest.mark.parametrize("parts", [1, 3, 40])
def test_hot_keys_over_many_partitions_match_a_plain_window(spark, parts):
    # made-up payments: loan 1 holds most rows, 300 of them on one day
    rows = []
    pid = 0
    for i in range(300):
        pid += 1
        rows.append((1, dt.date(2025, 1, 1), pid * 7 % 1000 + 10_000, (i * 13) % 50 - 3 if i % 17 else None))
    for d in range(60):
        for j in range(3):
            pid += 1
            rows.append((1, dt.date(2025, 1, 2) + dt.timedelta(days=d), 20_000 + pid, (d * j) % 40))
    for loan in (2, 3):
        for d in range(10):
            pid += 1
            rows.append((loan, dt.date(2025, 2, 1) + dt.timedelta(days=d), 30_000 + pid, d - 2))
    df = spark.createDataFrame(rows, "loan_id long, paid_on date, payment_id long, days_late long").repartition(4)
    got = sequence_scan(df, "loan_id", "paid_on", "payment_id", "days_late", lags=2, parts=parts)
    w = Window.partitionBy("loan_id").orderBy("paid_on", "payment_id")
    want = df.select(
        "payment_id",
        F.row_number().over(w).cast("long").alias("seq_pos"),
        F.max("days_late").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("seq_running_max"),
        F.lag("days_late", 1).over(w).alias("seq_lag_1"),
        F.lag("days_late", 2).over(w).alias("seq_lag_2"),
    )
    cols = ["payment_id", "seq_pos", "seq_running_max", "seq_lag_1", "seq_lag_2"]
    a = sorted(tuple(r) for r in got.select(*cols).collect())
    b = sorted(tuple(r) for r in want.select(*cols).collect())
    assert a == b


def test_rows_are_not_sorted_again_to_meet_earlier_partitions(spark):
    rows = [(k if k < 3 else None, dt.date(2025, 1, 1), 100 * k + i, i) for k in range(4) for i in range(40)]
    df = spark.createDataFrame(rows, "loan_id long, paid_on date, payment_id long, days_late long")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = sequence_scan(df, "loan_id", "paid_on", "payment_id", "days_late", lags=2, parts=7)
        plan = got._jdf.queryExecution().executedPlan().toString()
        assert next(line for line in plan.splitlines() if "Join" in line).strip(" :+-*").startswith("BroadcastHashJoin")
        for r in got.collect():
            i = r.days_late
            assert (r.seq_pos, r.seq_running_max, r.seq_lag_1, r.seq_lag_2) == (i + 1, i, i - 1 if i else None, i - 2 if i > 1 else None)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_tasks_of_a_scan_hold_a_bounded_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(ranking, "TASK_ROWS", 1000)
    df = spark.range(20_000).selectExpr("id % 10 AS loan_id", "date'2025-01-01' AS paid_on", "id AS payment_id", "id % 7 AS days_late")
    got = sequence_scan(df, "loan_id", "paid_on", "payment_id", "days_late")
    sizes = got.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in sizes) == 20_000 and max(r["count"] for r in sizes) <= 8000
