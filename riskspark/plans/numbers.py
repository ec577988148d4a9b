"""Jobs over raw whole-number entries: validation, power-of-two checks and
factorials.  Each is one projection of ``number_requests``; a bad entry gets
an error code on its row instead of failing the job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.functions import integers as I
from riskspark.sources.tables import read_table

POWER_RANGE = (2, 100000)


def _requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "number_requests")


def validate_whole_numbers(df: DataFrame, entered: str = "entered") -> DataFrame:
    """Adds ``value`` (bigint or NULL) and ``error``: 'missing' for NULL or
    empty text, 'not_digits' when any character is not a decimal digit
    (nothing is trimmed), 'out_of_range' for digit strings beyond a bigint."""
    e = F.col(entered)
    ok = I.is_digit_string(e)
    value = F.when(ok, I.digits_value(e))
    error = (
        F.when(e.isNull() | (F.length(e) == 0), F.lit("missing"))
        .when(~ok, F.lit("not_digits"))
        .when(value.isNull(), F.lit("out_of_range"))
    )
    return df.withColumns({"value": value, "error": error})


def number_request_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Value or error code of every raw entry."""
    return validate_whole_numbers(_requests(spark, source_dir)).select("request_id", "entered", "value", "error")


_TO_ASCII = f"translate(entered, '{I.DIGITS_FROM}', '{I.DIGITS_TO}')"

NUMBER_REQUEST_VALIDATION_SQL = f"""
WITH v AS (SELECT request_id, entered,
                  coalesce(regexp_full_match(entered, '\\p{{Nd}}+'), false) AS ok,
                  TRY_CAST({_TO_ASCII} AS BIGINT) AS n
           FROM number_requests)
SELECT request_id, entered, CASE WHEN ok THEN n END AS value,
       CASE WHEN entered IS NULL OR entered = '' THEN 'missing'
            WHEN NOT ok THEN 'not_digits'
            WHEN n IS NULL THEN 'out_of_range' END AS error
FROM v
"""


def power_of_two_check(spark: SparkSession, source_dir: str, lo: int = POWER_RANGE[0],
                       hi: int = POWER_RANGE[1]) -> DataFrame:
    """Whether each entered number in [lo, hi] is a power of two."""
    e = F.col("entered")
    parsed = I.is_lenient_int(e)
    n = F.when(parsed, I.lenient_int_value(e))
    df = _requests(spark, source_dir).withColumn("n", n)
    error = (
        F.when(~parsed, F.lit("invalid"))
        .when(F.col("n").isNull() | ~F.col("n").between(lo, hi), F.lit("out_of_range"))
    )
    return df.withColumn("error", error).select(
        "request_id", "n",
        F.when(F.col("error").isNull(), I.is_power_of_two("n")).alias("is_power"),
        "error",
    )


_SPACE_RE2 = r"[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]"

POWER_OF_TWO_CHECK_SQL = f"""
WITH p AS (SELECT request_id,
                  coalesce(regexp_full_match(entered, '{_SPACE_RE2}*[+-]?\\p{{Nd}}+(_\\p{{Nd}}+)*{_SPACE_RE2}*'),
                           false) AS ok,
                  TRY_CAST(translate(replace(regexp_replace(entered, '^{_SPACE_RE2}+|{_SPACE_RE2}+$', '', 'g'),
                                             '_', ''),
                                     '{I.DIGITS_FROM}', '{I.DIGITS_TO}') AS BIGINT) AS v
           FROM number_requests),
q AS (SELECT request_id, CASE WHEN ok THEN v END AS n, ok FROM p),
e AS (SELECT request_id, n, CASE WHEN NOT ok THEN 'invalid'
                                 WHEN n IS NULL OR n < 2 OR n > 100000 THEN 'out_of_range' END AS error FROM q)
SELECT request_id, n, CASE WHEN error IS NULL THEN bit_count(n) = 1 END AS is_power, error FROM e
"""


def factorial_of_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """n! of each valid entry, with 'invalid' and 'too_large' errors."""
    e = F.col("entered")
    ok = I.is_digit_string(e)
    df = _requests(spark, source_dir).withColumn("n", F.when(ok, I.digits_value(e)))
    error = F.when(~ok, F.lit("invalid")).when(
        F.col("n").isNull() | (F.col("n") > I.FACTORIAL_MAX), F.lit("too_large"))
    return df.withColumn("error", error).select(
        "request_id", "n",
        F.when(F.col("error").isNull(), I.factorial("n")).cast("bigint").alias("factorial"),
        "error",
    )


FACTORIAL_OF_REQUESTS_SQL = f"""
WITH v AS (SELECT request_id, coalesce(regexp_full_match(entered, '\\p{{Nd}}+'), false) AS ok,
                  TRY_CAST({_TO_ASCII} AS BIGINT) AS v
           FROM number_requests),
e AS (SELECT request_id, CASE WHEN ok THEN v END AS n,
             CASE WHEN NOT ok THEN 'invalid' WHEN v IS NULL OR v > 20 THEN 'too_large' END AS error FROM v)
SELECT request_id, n, CASE WHEN error IS NULL THEN CAST(factorial(CAST(n AS INTEGER)) AS BIGINT) END AS factorial,
       error
FROM e
"""
