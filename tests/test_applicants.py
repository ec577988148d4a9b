import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from riskspark.operators.ranking import running_sums, uniform_rank
from riskspark.plans import applicants as A
from riskspark.sources.tables import distinct_applications
from tests.conftest import ODD, SF
from tests.oracle import assert_matches

CASES = [
    (A.class_balance, A.CLASS_BALANCE_SQL),
    (A.formula_pd, A.FORMULA_PD_SQL),
    (A.formula_pd_labels, A.FORMULA_PD_LABELS_SQL),
    (A.bernoulli_split, A.BERNOULLI_SPLIT_SQL),
    (A.seeded_shuffle, A.SEEDED_SHUFFLE_SQL),
    (A.class_weights, A.CLASS_WEIGHTS_SQL),
    (A.feature_histogram, A.FEATURE_HISTOGRAM_SQL),
]


@pytest.mark.parametrize("base", [SF, ODD], ids=["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, base, job, sql):
    assert_matches(job(spark, base), base, sql)


def test_keyed_uniform_known_value(spark):
    from riskspark.functions.columns import keyed_uniform
    u = spark.range(1).select(keyed_uniform(42, "a", F.lit(7)).alias("u")).first()["u"]
    assert u == (3343762271633454 + 0.5) / 2**52


@pytest.mark.parametrize("base", [SF, ODD], ids=["sf0.01", "odd"])
def test_stratified_split_sizes_and_independence(spark, base):
    split = A.stratified_split(spark, base)
    rows = split.collect()
    n = len(rows)
    assert len({r.application_id for r in rows}) == n
    test = [r for r in rows if r.split == "test"]
    total = math.ceil(3 * n / 10)
    assert len(test) == total
    for cls in (0, 1):
        size = sum(1 for r in rows if r.defaulted == cls)
        got = sum(1 for r in test if r.defaulted == cls)
        exact = total * size / n
        assert math.floor(exact) <= got <= math.ceil(exact)
    again = A.stratified_split(spark, base).repartition(7, "defaulted").collect()
    assert sorted(rows) == sorted(again)


@pytest.mark.parametrize("parts", [1, 30])
def test_ranks_over_many_partitions_match_a_plain_window(spark, parts):
    # one group has most rows, and another one a null name
    df = spark.range(3000).selectExpr("id", "CASE WHEN id % 10 < 8 THEN 'a' WHEN id % 10 = 8 THEN 'b' END AS g", "(id * 7919 % 500) / 500 AS u")
    got = uniform_rank(df, "u", "id", ["g"], parts=parts)
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy("u", "id")).cast("long"))
    assert got.select(*want.columns).exceptAll(want).count() == 0 and got.count() == 3000
    sums = running_sums(df, "id", ["u"], ["g"], parts=parts).groupBy("g").agg(F.round(F.max("u_cum") - F.sum("u"), 6).alias("d"))
    assert {r.d for r in sums.collect()} == {0.0}


@pytest.mark.parametrize("base", [SF, ODD], ids=["sf0.01", "odd"])
def test_undersample_keeps_two_negatives_per_default(spark, base):
    kept = A.undersample_negatives(spark, base)
    pos = kept.filter("defaulted = 1").count()
    neg = kept.filter("defaulted = 0").count()
    assert neg == 2 * pos and pos > 0
    train = A.split_development(distinct_applications(spark, base)).filter("split = 'train'")
    assert kept.filter("defaulted = 1").count() == train.filter("defaulted = 1").count()
    assert kept.join(train, "application_id", "left_anti").count() == 0


def test_undersample_fails_without_enough_negatives(spark):
    from riskspark.operators.sampling import undersample
    df = spark.createDataFrame([(1, 1), (2, 1), (3, 0)], "application_id long, defaulted int")
    with pytest.raises(ValueError):
        undersample(df, "application_id", "defaulted", ratio=2)


def test_shuffle_positions_are_a_permutation(spark):
    pos = A.seeded_shuffle(spark, ODD)
    vals = sorted(r.position for r in pos.collect())
    assert vals == list(range(1, len(vals) + 1))
    other = A.seeded_shuffle(spark, ODD, seed=7)
    assert pos.join(other, ["application_id", "position"]).count() < len(vals)


def test_selection_narrows_down_large_classes(spark, monkeypatch):
    from riskspark.operators import sampling

    monkeypatch.setattr(sampling, "FEW", 5)
    monkeypatch.setattr(sampling, "PASS_BITS", 3)
    rows = [(k, k % 3 if k % 3 else None, (k * 7919 % 1000 // 2 + 0.5) / 500) for k in range(1000)]
    df = spark.createDataFrame(rows, "id long, cls int, u double")
    want = {k for cls, n in ((1, 100), (2, 333), (None, 1)) for _, k in sorted((u, k) for k, c, u in rows if c == cls)[:n]}
    assert {r.id for r in df.where(sampling.smallest(df, "u", "id", "cls", {1: 100, 2: 333, None: 1, 7: 0})).collect()} == want
