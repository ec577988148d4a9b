import pytest
from pyspark.sql import functions as F

from riskspark.functions import arrays as A
from riskspark.functions import integers as I
from riskspark.plans import arrays, numbers
from tests.conftest import ODD, SF
from tests.oracle import assert_matches

CASES = [
    (arrays.reading_celsius, arrays.READING_CELSIUS_SQL),
    (arrays.reading_shift, arrays.READING_SHIFT_SQL),
    (arrays.reading_pick_and_slice, arrays.READING_PICK_AND_SLICE_SQL),
    (arrays.reading_reverse, arrays.READING_REVERSE_SQL),
    (arrays.reading_code_union, arrays.READING_CODE_UNION_SQL),
    (arrays.reading_stats, arrays.READING_STATS_SQL),
    (numbers.number_request_validation, numbers.NUMBER_REQUEST_VALIDATION_SQL),
    (numbers.power_of_two_check, numbers.POWER_OF_TWO_CHECK_SQL),
    (numbers.factorial_of_requests, numbers.FACTORIAL_OF_REQUESTS_SQL),
]


@pytest.mark.parametrize("base", [SF, ODD], ids=["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, base, job, sql):
    assert_matches(job(spark, base), base, sql)


def test_array_examples(spark):
    df = spark.createDataFrame(
        [([0.0, 12.0, 45.21, 34.0, 99.91, 32.0], [0, 10, 20], [20, 10, 30]),
         ([32.0, 212.0], [100, 200, 300], [300, 400, 500]),
         ([10.0, 20.0, 30.0, 40.0, 50.0], None, []),
         ([], [3, None, 3], None),
         (None, None, None),
         ([1.0, None, 3.0], [], [])],
        "t array<double>, a array<bigint>, b array<bigint>")
    got = df.select(
        A.fahrenheit_to_celsius("t").alias("c"), A.sorted_union("a", "b").alias("u"),
        A.array_at("t", -1).alias("last"), A.array_at("t", 7).alias("far"),
        A.array_slice("t", 0, 3).alias("s"), A.array_add("t", 10.0).alias("p"),
        A.array_reverse("t").alias("r"), A.non_null_count("t").alias("n"), A.array_mean("t").alias("m"),
    ).collect()
    assert got[0].c == [-17.78, -11.11, 7.34, 1.11, 37.73, 0.0]
    assert got[1].c == [0.0, 100.0]
    assert got[0].u == [0, 10, 20, 30] and got[1].u == [100, 200, 300, 400, 500]
    assert got[2].u == [] and got[3].u == [3] and got[4].u == []
    assert got[2].last == 50.0 and got[2].s == [10.0, 20.0, 30.0] and got[2].far is None
    assert got[3].last is None and got[3].s == [] and got[4].s is None and got[4].c is None
    assert got[2].r == [50.0, 40.0, 30.0, 20.0, 10.0]
    assert got[5].p == [11.0, None, 13.0] and got[5].r == [3.0, None, 1.0]
    assert got[5].n == 2 and got[5].m == 2.0 and got[3].n == 0 and got[3].m is None


def test_reverse_twice_is_identity(spark):
    df = arrays.reading_reverse(spark, ODD)
    back = df.select("reading_id", A.array_reverse("temps_reversed").alias("t"))
    raw = spark.read.parquet(f"{ODD}/reading_arrays.parquet").select("reading_id", F.col("temps_f").alias("t"))
    assert back.exceptAll(raw).count() == 0


def test_number_examples(spark):
    # made-up entries covering each rule
    entries = ["4", "5", "6", "7.5", "21", "8", "40", "1", "100001", " 16 ", "00017", "１２",
               "", None, "-3", "+8", "1_024", "99999999999999999999", "abc"]
    df = spark.createDataFrame([(i, e) for i, e in enumerate(entries)], "request_id long, entered string")
    v = numbers.validate_whole_numbers(df).collect()
    assert [(r.value, r.error) for r in v[:3]] == [(4, None), (5, None), (6, None)]
    assert v[3].error == "not_digits" and v[10].value == 17 and v[11].value == 12
    assert v[12].error == "missing" and v[13].error == "missing" and v[17].error == "out_of_range"
    lenient = df.select(F.when(I.is_lenient_int("entered"), I.lenient_int_value("entered")).alias("n"),
                        I.is_power_of_two(I.lenient_int_value("entered")).alias("p")).collect()
    assert lenient[5].p is True and lenient[6].p is False and lenient[9].n == 16 and lenient[9].p is True
    assert lenient[15].n == 8 and lenient[16].n == 1024 and lenient[14].n == -3 and lenient[3].n is None
    fac = df.select(I.factorial(I.digits_value("entered")).alias("f")).collect()
    assert [r.f for r in fac[:3]] == [24, 120, 720] and fac[4].f is None
