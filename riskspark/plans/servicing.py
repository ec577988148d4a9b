"""Loan-servicing reports over the loan book and current payments.

Every report starts from the current version of each payment.  Payments are
aggregated per loan (and month, or day) before they meet the loan table, so
the one facility that carries a tenth of all payments reaches the join as a
few hundred rows instead of millions.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskspark.functions.columns import cohort_month, month_index, months_on_book, round_half_up
from riskspark.operators.ranking import written
from riskspark.operators.sequences import sequence_scan
from riskspark.plans.common import CURRENT_PAYMENTS_SQL, output_dir, write_table
from riskspark.session import shuffle_partitions
from riskspark.sources.tables import read_current_payments, read_table

LATE_DAYS = 30


# ------------------------------------------------------------ statuses

def delinquency_status(days_late: str = "days_late", early_max: int = LATE_DAYS):
    """'current' at 0 days, 'early' from 1 to ``early_max``, else 'critical'
    (NULL and negative delays included)."""
    d = F.col(days_late)
    return (
        F.when(d == 0, F.lit("current"))
        .when(d.between(1, early_max), F.lit("early"))
        .otherwise(F.lit("critical"))
    )


# ------------------------------------------------------------- vintage

def vintage(loans: DataFrame, payments: DataFrame, by: list[str] | None = None, late_days: int = LATE_DAYS) -> DataFrame:
    """Per opening month (and ``by`` columns of the loan) and months on book:
    loans with a payment at that age, late payments and late / loans x 100.

    Loans with no payment form one NULL-age row each.  Payments on loans
    missing from ``loans`` are ignored.
    """
    return vintage_from_monthly(loans, monthly_payments(payments, late_days), by)


def monthly_payments(payments: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    """(loan_id, _paid_m, _late): late payments per loan and payment month
    (12 x year + month).  Counts add up, so partial tables can be summed."""
    return payments.groupBy("loan_id", month_index("paid_on").alias("_paid_m")).agg(
        F.count_if(F.col("days_late") > late_days).alias("_late")
    )


def vintage_from_monthly(loans: DataFrame, per_month: DataFrame, by: list[str] | None = None) -> DataFrame:
    """The vintage report from per-(loan, payment month) late counts."""
    by = list(by or [])
    book = loans.select("loan_id", "opened_on", *by)
    joined = book.join(per_month, "loan_id", "left").select(
        "loan_id",
        *by,
        cohort_month("opened_on").alias("cohort"),
        (F.col("_paid_m") - month_index("opened_on")).cast("int").alias("age"),
        F.coalesce(F.col("_late"), F.lit(0)).alias("_late"),
    )
    keys = [*by, "cohort", "age"]
    # One row per (loan, age) after the monthly pre-aggregation, so the
    # row count is the distinct loan count without a distinct aggregate.
    out = joined.groupBy(*keys).agg(F.count(F.lit(1)).alias("loans"), F.sum("_late").cast("long").alias("late"))
    return out.withColumn("rate_pct", _late_rate("loans"))


def _late_rate(loans: str):
    return round_half_up(F.col("late").cast("double") * F.lit(100.0) / F.col(loans), 2)


def vintage_sketches(loans: DataFrame, payments: DataFrame, lg_entries: int, late_days: int = LATE_DAYS) -> DataFrame:
    """(cohort, age, loan_sketch, late): late payments, and a sketch of the loans with a
    payment at that age.  Tables of different payments can be stored and merged.

    The sketches are built before the shuffle and have a fixed largest size, so no
    row per loan moves for the sake of counting loans."""
    paid = loans.select("loan_id", "opened_on").join(payments.select("loan_id", "paid_on", "days_late"), "loan_id", "left")
    return paid.groupBy(cohort_month("opened_on").alias("cohort"), months_on_book("opened_on", "paid_on").alias("age")).agg(
        F.theta_sketch_agg("loan_id", lg_entries).alias("loan_sketch"), F.count_if(F.col("days_late") > late_days).alias("late"))


def merged_vintage(sketches: DataFrame, lg_entries: int) -> DataFrame:
    """The vintage report of one or more tables of ``vintage_sketches``."""
    merged = sketches.groupBy("cohort", "age").agg(F.theta_union_agg("loan_sketch", lg_entries).alias("_loans"), F.sum("late").cast("long").alias("late"))
    return merged.select("cohort", "age", F.theta_sketch_estimate("_loans").cast("long").alias("loans_approx"), "late").withColumn("rate_pct", _late_rate("loans_approx"))


def vintage_report(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Vintage report of the whole loan book, written as a table."""
    loans = read_table(spark, source_dir, "loan_accounts")
    payments = read_current_payments(spark, source_dir)
    report = vintage(loans, payments).select("cohort", "age", "loans", "late", "rate_pct")
    path = output_dir(spark, "vintage_report", target_dir)
    return write_table(report.orderBy("cohort", "age"), path).orderBy("cohort", "age")


def vintage_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    loans = read_table(spark, source_dir, "loan_accounts")
    payments = read_current_payments(spark, source_dir)
    return vintage(loans, payments, by=["product"]).select(
        "product", "cohort", "age", "loans", "late", "rate_pct"
    )


def vintage_report_approx(spark: SparkSession, source_dir: str, lg_entries: int = 14, target_dir: str | None = None) -> DataFrame:
    """The vintage report with estimated loan counts, for books too large to count.

    Counts are exact up to 2 ** ``lg_entries`` loans and beyond that off by less than
    3 / sqrt(2 ** lg_entries), 2.3%, in all but one of 400 groups.  The sketches are
    written, so a later load only needs its own."""
    loans = read_table(spark, source_dir, "loan_accounts")
    sketches = vintage_sketches(loans, read_current_payments(spark, source_dir), lg_entries)
    return merged_vintage(write_table(sketches, f"{output_dir(spark, 'vintage_report_approx', target_dir)}/sketches"), lg_entries)


#: The cuts of the loan book that ``vintage_segments`` reports.
SEGMENTS = ("product", "branch", "term_months")


def store_loan_months(spark: SparkSession, source_dir: str, target_dir: str, buckets: int | None = None) -> tuple[str, str]:
    """Store the loan book and the late payments per loan and month as two tables of
    the catalog, both bucketed by loan, and return their names.

    Reports that read them join loans to payments without moving either.  Payments are
    summed up before they are bucketed, so a loan with a large share of all payments
    fills its bucket with a row per month and no more.
    """
    buckets = buckets or shuffle_partitions(spark)
    run = uuid.uuid4().hex
    tables = {"loan_book": read_table(spark, source_dir, "loan_accounts"), "loan_months": monthly_payments(read_current_payments(spark, source_dir))}
    names = []
    for name, rows in tables.items():
        names.append(f"{name}_{run}")
        # dealt out as the buckets are, so that each is one file
        rows.repartition(buckets, "loan_id").write.bucketBy(buckets, "loan_id").sortBy("loan_id").option("path", f"{target_dir}/{name}_{run}").saveAsTable(names[-1])
    return names[0], names[1]


def vintage_segments(spark: SparkSession, source_dir: str, target_dir: str | None = None, segments: Sequence[str] = SEGMENTS) -> DataFrame:
    """The vintage report of the whole book and of each of its ``segments``, from one join
    of stored tables: (segment, value, cohort, age, loans, late, rate_pct).

    A loan has one value of each segment, so the finest counts add up to all others.
    The rows of the whole book have the segment 'all' and a null value."""
    book, months = store_loan_months(spark, source_dir, output_dir(spark, "vintage_segments", target_dir))
    finest = vintage_from_monthly(spark.table(book), spark.table(months), list(segments))
    cuts = [F.struct(F.lit(name).alias("segment"), value.cast("string").alias("value")) for name, value in [("all", F.lit(None)), *[(s, F.col(s)) for s in segments]]]
    counted = finest.select(F.inline(F.array(*cuts)), "cohort", "age", "loans", "late").groupBy("segment", "value", "cohort", "age")
    return counted.agg(F.sum("loans").alias("loans"), F.sum("late").alias("late")).withColumn("rate_pct", _late_rate("loans"))


VINTAGE_REPORT_SQL = f"""
WITH cp AS ({CURRENT_PAYMENTS_SQL}),
j AS (
    SELECT l.loan_id, strftime(l.opened_on, '%Y-%m') AS cohort,
           CAST((year(p.paid_on) - year(l.opened_on)) * 12
                + month(p.paid_on) - month(l.opened_on) AS INTEGER) AS age,
           p.days_late
    FROM loan_accounts l LEFT JOIN cp p ON p.loan_id = l.loan_id)
SELECT cohort, age, count(DISTINCT loan_id) AS loans,
       count(*) FILTER (WHERE days_late > 30) AS late,
       round(CAST(count(*) FILTER (WHERE days_late > 30) AS DOUBLE) * 100.0
             / count(DISTINCT loan_id), 2) AS rate_pct
FROM j GROUP BY cohort, age ORDER BY cohort, age
"""

VINTAGE_BY_PRODUCT_SQL = f"""
WITH cp AS ({CURRENT_PAYMENTS_SQL}),
j AS (
    SELECT l.loan_id, l.product, strftime(l.opened_on, '%Y-%m') AS cohort,
           CAST((year(p.paid_on) - year(l.opened_on)) * 12
                + month(p.paid_on) - month(l.opened_on) AS INTEGER) AS age,
           p.days_late
    FROM loan_accounts l LEFT JOIN cp p ON p.loan_id = l.loan_id)
SELECT product, cohort, age, count(DISTINCT loan_id) AS loans,
       count(*) FILTER (WHERE days_late > 30) AS late,
       round(CAST(count(*) FILTER (WHERE days_late > 30) AS DOUBLE) * 100.0
             / count(DISTINCT loan_id), 2) AS rate_pct
FROM j GROUP BY product, cohort, age
"""

VINTAGE_SEGMENTS_SQL = f"""
WITH cp AS ({CURRENT_PAYMENTS_SQL}),
s AS (
    SELECT loan_id, opened_on, 'all' AS segment, CAST(NULL AS VARCHAR) AS value FROM loan_accounts
    UNION ALL SELECT loan_id, opened_on, 'product', product FROM loan_accounts
    UNION ALL SELECT loan_id, opened_on, 'branch', branch FROM loan_accounts
    UNION ALL SELECT loan_id, opened_on, 'term_months', CAST(term_months AS VARCHAR) FROM loan_accounts),
j AS (
    SELECT s.*, strftime(s.opened_on, '%Y-%m') AS cohort, p.days_late,
           CAST((year(p.paid_on) - year(s.opened_on)) * 12 + month(p.paid_on) - month(s.opened_on) AS INTEGER) AS age
    FROM s LEFT JOIN cp p ON p.loan_id = s.loan_id)
SELECT segment, value, cohort, age, count(DISTINCT loan_id) AS loans, count(*) FILTER (WHERE days_late > 30) AS late,
       round(CAST(count(*) FILTER (WHERE days_late > 30) AS DOUBLE) * 100.0 / count(DISTINCT loan_id), 2) AS rate_pct
FROM j GROUP BY segment, value, cohort, age
"""


# ----------------------------------------------------- payment history

def stored_delays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loan, date and delay of each current payment, found once and stored."""
    return written(read_current_payments(spark, source_dir).select("loan_id", "payment_id", "paid_on", "days_late"), "payments")


def payment_sequences(payments: DataFrame, lags: int = 2) -> DataFrame:
    """Payments of each loan in (paid_on, payment_id) order with position,
    running worst delay and the delays of the previous ``lags`` payments."""
    return sequence_scan(payments, "loan_id", "paid_on", "payment_id", "days_late", lags=lags)


def _mean_non_null(*cols):
    total = None
    count = None
    for c in cols:
        v = F.coalesce(c.cast("double"), F.lit(0.0))
        n = F.when(c.isNotNull(), F.lit(1)).otherwise(F.lit(0))
        total = v if total is None else total + v
        count = n if count is None else count + n
    return F.when(count > 0, total / count)


def payment_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Worst delay so far, mean delay of this and the previous payment (1
    decimal) and the payment number, for every current payment."""
    seq = payment_sequences(stored_delays(spark, source_dir), lags=1)
    return seq.select(
        "loan_id",
        "payment_id",
        "paid_on",
        "days_late",
        F.col("seq_running_max").alias("max_late_so_far"),
        round_half_up(_mean_non_null(F.col("days_late"), F.col("seq_lag_1")), 1).alias("avg_late_2"),
        F.col("seq_pos").cast("int").alias("payment_number"),
    )


def worst_recent_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Worst delay over this payment and the two before it, per loan."""
    seq = payment_sequences(stored_delays(spark, source_dir), lags=2)
    return seq.select(
        "loan_id",
        "payment_id",
        "paid_on",
        F.greatest("days_late", "seq_lag_1", "seq_lag_2").alias("max_late_last_3"),
    )


WORST_RECENT_DELAY_SQL = f"""
WITH cp AS ({CURRENT_PAYMENTS_SQL})
SELECT loan_id, payment_id, paid_on,
       max(days_late) OVER (PARTITION BY loan_id ORDER BY paid_on, payment_id
                            ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS max_late_last_3
FROM cp
"""


def payment_history_peers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Worst delay to date where same-day payments of a loan share a value.

    The running maximum runs over one row per (loan, day), which bounds the
    rows of even the largest loan by the number of calendar days.
    """
    payments = read_current_payments(spark, source_dir)
    daily = payments.groupBy("loan_id", "paid_on").agg(F.max("days_late").alias("_day_max"))
    w = Window.partitionBy("loan_id").orderBy("paid_on").rowsBetween(Window.unboundedPreceding, 0)
    to_date = daily.select("loan_id", "paid_on", F.max("_day_max").over(w).alias("max_late_to_date"))
    return payments.join(to_date, ["loan_id", "paid_on"], "inner").select(
        "loan_id", "payment_id", "paid_on", "days_late", "max_late_to_date"
    )


PAYMENT_HISTORY_PEERS_SQL = f"""
WITH cp AS ({CURRENT_PAYMENTS_SQL})
SELECT loan_id, payment_id, paid_on, days_late,
       max(days_late) OVER (PARTITION BY loan_id ORDER BY paid_on
                            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_late_to_date
FROM cp
"""


# ---------------------------------------------------- status reports

def recent_status(loans: DataFrame, payments: DataFrame, since: str = "2026-03-01",
                  min_principal: float = 10000.0) -> DataFrame:
    """Payments on or after ``since`` on loans with principal strictly above
    ``min_principal``, each with its delinquency status."""
    since_d = _dt.date.fromisoformat(since)
    recent = payments.filter(F.col("paid_on") >= F.lit(since_d))
    big = loans.filter(F.col("principal") > F.lit(float(min_principal))).select("loan_id", "principal")
    return recent.join(big, "loan_id", "inner").select(
        "loan_id", "principal", "payment_id", "paid_on", "days_late",
        delinquency_status().alias("status"),
    )


def recent_payment_status(spark: SparkSession, source_dir: str, since: str = "2026-03-01",
                          min_principal: float = 10000.0) -> DataFrame:
    loans = read_table(spark, source_dir, "loan_accounts")
    payments = read_current_payments(spark, source_dir)
    return recent_status(loans, payments, since, min_principal).orderBy("loan_id", "paid_on")


def payment_delinquency_status(spark: SparkSession, source_dir: str,
                               early_max: int = LATE_DAYS) -> DataFrame:
    payments = read_current_payments(spark, source_dir)
    filled = payments.withColumn("_filled", F.coalesce(F.col("days_late"), F.lit(0)))
    return filled.select(
        "payment_id",
        "loan_id",
        "days_late",
        delinquency_status("days_late", early_max).alias("status"),
        delinquency_status("_filled", early_max).alias("status_missing_current"),
    )


PAYMENT_DELINQUENCY_STATUS_SQL = f"""
WITH cp AS ({CURRENT_PAYMENTS_SQL})
SELECT payment_id, loan_id, days_late,
       CASE WHEN days_late = 0 THEN 'current' WHEN days_late BETWEEN 1 AND 30 THEN 'early'
            ELSE 'critical' END AS status,
       CASE WHEN coalesce(days_late, 0) = 0 THEN 'current'
            WHEN coalesce(days_late, 0) BETWEEN 1 AND 30 THEN 'early'
            ELSE 'critical' END AS status_missing_current
FROM cp
"""


# --------------------------------------------------- loan-level features

def behavioural_features(spark: SparkSession, source_dir: str, as_of: str = "2026-06-30") -> DataFrame:
    """Delay features per loan as of a snapshot date, for a behavioural score."""
    as_of_d = _dt.date.fromisoformat(as_of)
    loans = read_table(spark, source_dir, "loan_accounts").filter(F.col("opened_on") <= F.lit(as_of_d))
    payments = stored_delays(spark, source_dir).filter(F.col("paid_on") <= F.lit(as_of_d))
    seq = payment_sequences(payments, lags=2)
    last = F.max_by(
        F.struct(
            F.greatest("days_late", "seq_lag_1", "seq_lag_2").alias("worst3"),
            _mean_non_null(F.col("days_late"), F.col("seq_lag_1")).alias("avg2"),
        ),
        F.struct("paid_on", "payment_id"),
    )
    per_loan = seq.groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max("days_late").alias("worst_late_ever"),
        last.alias("_last"),
        F.max("paid_on").alias("last_paid_on"),
    )
    return loans.select("loan_id", "opened_on").join(per_loan, "loan_id", "left").select(
        "loan_id",
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("payments"),
        "worst_late_ever",
        F.col("_last.worst3").alias("worst_late_last_3"),
        F.col("_last.avg2").alias("avg_late_last_2"),
        "last_paid_on",
        months_on_book("opened_on", F.lit(as_of_d)).alias("months_on_book"),
    )


BEHAVIOURAL_FEATURES_SQL = f"""
WITH cp AS ({CURRENT_PAYMENTS_SQL}),
s AS (
    SELECT loan_id, paid_on, days_late,
           row_number() OVER (PARTITION BY loan_id ORDER BY paid_on DESC, payment_id DESC) AS back
    FROM cp WHERE paid_on <= DATE '2026-06-30'),
f AS (
    SELECT loan_id, count(*) AS payments, max(days_late) AS worst_late_ever,
           max(days_late) FILTER (WHERE back <= 3) AS worst_late_last_3,
           avg(days_late) FILTER (WHERE back <= 2) AS avg_late_last_2,
           max(paid_on) AS last_paid_on
    FROM s GROUP BY loan_id)
SELECT l.loan_id, coalesce(f.payments, 0) AS payments, f.worst_late_ever, f.worst_late_last_3,
       f.avg_late_last_2, f.last_paid_on,
       CAST((2026 - year(l.opened_on)) * 12 + 6 - month(l.opened_on) AS INTEGER) AS months_on_book
FROM loan_accounts l LEFT JOIN f ON f.loan_id = l.loan_id
WHERE l.opened_on <= DATE '2026-06-30'
"""


def customer_exposure_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: loans, principal granted, payments, late payments and the
    worst delay.  Payments are summed per loan first, so the facility with a
    tenth of all payments reaches the join as one row."""
    loans = read_table(spark, source_dir, "loan_accounts").filter(F.col("customer_id").isNotNull())
    per_loan = read_current_payments(spark, source_dir).groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("_payments"),
        F.count_if(F.col("days_late") > LATE_DAYS).alias("_late"),
        F.max("days_late").alias("_worst"),
    )
    joined = loans.select("loan_id", "customer_id", "principal").join(per_loan, "loan_id", "left")
    return joined.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum("principal").alias("principal_total"),
        F.coalesce(F.sum("_payments"), F.lit(0)).cast("long").alias("payments"),
        F.coalesce(F.sum("_late"), F.lit(0)).cast("long").alias("late_payments"),
        F.max("_worst").alias("worst_days_late"),
    )


CUSTOMER_EXPOSURE_SUMMARY_SQL = f"""
WITH cp AS ({CURRENT_PAYMENTS_SQL}),
pl AS (SELECT loan_id, count(*) AS n, count(*) FILTER (WHERE days_late > 30) AS late,
              max(days_late) AS worst FROM cp GROUP BY loan_id)
SELECT l.customer_id, count(*) AS loans, sum(l.principal) AS principal_total,
       CAST(coalesce(sum(pl.n), 0) AS BIGINT) AS payments,
       CAST(coalesce(sum(pl.late), 0) AS BIGINT) AS late_payments,
       max(pl.worst) AS worst_days_late
FROM loan_accounts l LEFT JOIN pl ON pl.loan_id = l.loan_id
WHERE l.customer_id IS NOT NULL
GROUP BY l.customer_id
"""


# ------------------------------------------------------ data quality

def repayment_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of delivery problems per UTC load day.

    One shuffle on payment_id finds the latest version of each payment; the
    exact-copy count groups on all columns and reuses that partitioning.  Rows
    are then summed per (load day, loan) before the loan lookup.
    """
    from riskspark.functions.columns import utc_date

    raw = read_table(spark, source_dir, "repayments")
    cols = raw.columns
    latest = raw.withColumn("_latest", F.max("loaded_at").over(Window.partitionBy("payment_id")))
    copies = latest.groupBy(*cols, "_latest").agg(F.count(F.lit(1)).alias("_copies"))
    flagged = copies.select(
        utc_date("loaded_at").alias("load_day"),
        "loan_id",
        F.col("_copies"),
        (F.col("_copies") - 1).alias("_dups"),
        (F.col("loaded_at") < F.col("_latest")).cast("long").alias("_superseded"),
        (F.col("days_late").isNull().cast("long") * F.col("_copies")).alias("_null"),
        ((F.col("days_late") < 0).cast("long") * F.col("_copies")).alias("_neg"),
        (
            (F.datediff(utc_date("loaded_at"), F.col("paid_on")) > LATE_DAYS).cast("long")
            * F.col("_copies")
        ).alias("_late_arrival"),
    )
    per_day_loan = flagged.groupBy("load_day", "loan_id").agg(
        F.sum("_copies").alias("rows"),
        F.sum("_dups").alias("exact_duplicates"),
        F.sum("_superseded").alias("superseded"),
        F.sum("_null").alias("null_days_late"),
        F.coalesce(F.sum("_neg"), F.lit(0)).alias("negative_days_late"),
        F.coalesce(F.sum("_late_arrival"), F.lit(0)).alias("late_arrivals"),
    )
    known = read_table(spark, source_dir, "loan_accounts").select("loan_id").distinct().withColumn(
        "_known", F.lit(True)
    )
    with_known = per_day_loan.join(known, "loan_id", "left")
    return with_known.groupBy("load_day").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.sum("exact_duplicates").cast("long").alias("exact_duplicates"),
        F.sum("superseded").cast("long").alias("superseded"),
        F.sum("null_days_late").cast("long").alias("null_days_late"),
        F.sum("negative_days_late").cast("long").alias("negative_days_late"),
        F.sum(F.when(F.col("_known").isNull(), F.col("rows")).otherwise(F.lit(0))).cast("long").alias(
            "unknown_loan"
        ),
        F.sum("late_arrivals").cast("long").alias("late_arrivals"),
    )


REPAYMENT_QUALITY_REPORT_SQL = """
WITH d AS (
    SELECT *, count(*) AS copies FROM repayments
    GROUP BY ALL),
m AS (SELECT payment_id, max(loaded_at) AS latest FROM repayments GROUP BY payment_id),
k AS (SELECT DISTINCT loan_id FROM loan_accounts)
SELECT CAST(d.loaded_at AT TIME ZONE 'UTC' AS DATE) AS load_day,
       CAST(sum(copies) AS BIGINT) AS rows,
       CAST(sum(copies - 1) AS BIGINT) AS exact_duplicates,
       CAST(count(*) FILTER (WHERE d.loaded_at < m.latest) AS BIGINT) AS superseded,
       CAST(coalesce(sum(copies) FILTER (WHERE d.days_late IS NULL), 0) AS BIGINT) AS null_days_late,
       CAST(coalesce(sum(copies) FILTER (WHERE d.days_late < 0), 0) AS BIGINT) AS negative_days_late,
       CAST(coalesce(sum(copies) FILTER (WHERE k.loan_id IS NULL), 0) AS BIGINT) AS unknown_loan,
       CAST(coalesce(sum(copies) FILTER (
           WHERE CAST(d.loaded_at AT TIME ZONE 'UTC' AS DATE) - d.paid_on > 30), 0) AS BIGINT)
           AS late_arrivals
FROM d JOIN m ON m.payment_id = d.payment_id LEFT JOIN k ON k.loan_id = d.loan_id
GROUP BY 1
"""


# ---------------------------------------------------------- roll rates

#: Delinquency statuses from the best to the worst.
STATUSES = ("current", "early", "critical")


def loan_roll_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loans that move from one delinquency bucket to another, month by month.

    A loan's bucket is the worst status of its payments in a calendar month, or
    'none' without one.  ``share`` is the part of the loans in ``from_bucket`` in
    ``month`` that are in ``to_bucket`` a month later; the latest month with a
    payment has no next one and is left out.
    """
    payments = read_current_payments(spark, source_dir).where(F.col("paid_on").isNotNull())
    statuses = F.array(*map(F.lit, STATUSES))
    monthly = payments.groupBy("loan_id", month_index("paid_on").alias("_m")).agg(F.max(F.array_position(statuses, delinquency_status())).alias("_s"))
    monthly = monthly.join(read_table(spark, source_dir, "loan_accounts").select("loan_id").distinct(), "loan_id")
    later = Window.partitionBy("loan_id").orderBy("_m")
    moves = monthly.select(
        "_m", statuses[F.col("_s").cast("int") - 1].alias("from_bucket"),
        F.when(F.lead("_m").over(later) == F.col("_m") + 1, statuses[F.lead("_s").over(later).cast("int") - 1]).otherwise(F.lit("none")).alias("to_bucket"))
    counts = moves.groupBy("_m", "from_bucket", "to_bucket").agg(F.count(F.lit(1)).alias("loans"))
    last = counts.agg(F.max("_m").alias("_last"))
    year, month = F.floor((F.col("_m") - 1) / 12), F.pmod(F.col("_m") - 1, F.lit(12)) + 1
    return counts.join(F.broadcast(last), F.col("_m") < F.col("_last")).select(
        F.format_string("%04d-%02d", year.cast("int"), month.cast("int")).alias("month"), "from_bucket", "to_bucket", "loans",
        (F.col("loans") / F.sum("loans").over(Window.partitionBy("_m", "from_bucket"))).alias("share"))


LOAN_ROLL_RATES_SQL = f"""
WITH p AS (
    SELECT loan_id, date_trunc('month', paid_on) AS m,
           max(CASE WHEN days_late = 0 THEN 1 WHEN days_late BETWEEN 1 AND 30 THEN 2 ELSE 3 END) AS s
    FROM ({CURRENT_PAYMENTS_SQL}) WHERE paid_on IS NOT NULL AND loan_id IN (SELECT loan_id FROM loan_accounts) GROUP BY ALL),
t AS (
    SELECT a.m, a.s AS f, coalesce(b.s, 0) AS t, count(*) AS loans
    FROM p a LEFT JOIN p b ON a.loan_id = b.loan_id AND b.m = a.m + INTERVAL 1 MONTH
    WHERE a.m < (SELECT max(m) FROM p) GROUP BY ALL)
SELECT strftime(m, '%Y-%m') AS month, ['none', 'current', 'early', 'critical'][f + 1] AS from_bucket,
       ['none', 'current', 'early', 'critical'][t + 1] AS to_bucket, loans, loans / sum(loans) OVER (PARTITION BY m, f) AS share
FROM t
"""
