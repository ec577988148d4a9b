"""Applicant-level jobs: class balance, the formula PD and its labels,
reproducible splits and samples, class weights and feature histograms."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.functions.columns import (
    clip,
    formula_pd as formula_pd_col,
    keyed_normal,
    threshold_label,
    utc_instant,
    utc_year,
)
from riskspark.operators.histogram import equal_width_histogram, histogram_sql
from riskspark.operators.metrics import discrimination
from riskspark.operators.ranking import written
from riskspark.operators.sampling import (
    bernoulli_split as bernoulli_split_op,
    class_weights as class_weights_op,
    seeded_positions,
    stratified_split as stratified_split_op,
    undersample,
)
from riskspark.plans.common import CURRENT_SERIES_SQL, DISTINCT_APPLICATIONS_SQL
from riskspark.sources.schemas import FEATURES
from riskspark.sources.tables import distinct_applications, read_current_series

DEV_END = "2025-01-01"
OOT_END = "2026-01-01"


def matured(apps: DataFrame) -> DataFrame:
    return apps.filter(F.col("defaulted").isNotNull())


def development(apps: DataFrame) -> DataFrame:
    """Matured applications received before 2025 (UTC)."""
    return matured(apps).filter(F.col("applied_at") < utc_instant(DEV_END))


def out_of_time(apps: DataFrame, matured_only: bool = True) -> DataFrame:
    """Applications received in 2025 (UTC)."""
    base = matured(apps) if matured_only else apps
    return base.filter((F.col("applied_at") >= utc_instant(DEV_END)) & (F.col("applied_at") < utc_instant(OOT_END)))


def development_condition():
    """Matured and received before 2025 (UTC), on raw application columns."""
    return F.col("defaulted").isNotNull() & (F.col("applied_at") < utc_instant(DEV_END))


def development_applications(spark: SparkSession, source_dir: str) -> DataFrame:
    """The development sample, filtered at the scan."""
    return distinct_applications(spark, source_dir, where=development_condition())


def out_of_time_applications(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matured applications received in 2025 (UTC), filtered at the scan."""
    cond = (F.col("defaulted").isNotNull() & (F.col("applied_at") >= utc_instant(DEV_END))
            & (F.col("applied_at") < utc_instant(OOT_END)))
    return distinct_applications(spark, source_dir, where=cond)


def split_development(apps: DataFrame, test_size: float = 0.3, seed: int = 42) -> DataFrame:
    """The development sample with a 'train' / 'test' ``split`` column."""
    return stratified_split_op(development(apps), "application_id", "defaulted", test_size, seed)


# ------------------------------------------------------------------ jobs

def class_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per application year: rows, defaults, non-defaults, default rate and
    non-defaults per default."""
    apps = matured(distinct_applications(spark, source_dir))
    agg = apps.groupBy(utc_year("applied_at").alias("year")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("defaulted") == 1).alias("positives"),
        F.count_if(F.col("defaulted") == 0).alias("negatives"),
    )
    return agg.select(
        F.col("year").cast("int"), "rows", "positives", "negatives",
        (F.col("positives") / F.col("rows")).alias("default_rate"),
        F.try_divide(F.col("negatives").cast("double"), F.col("positives").cast("double")).alias("neg_per_pos"),
    )


CLASS_BALANCE_SQL = f"""
SELECT CAST(year(applied_at AT TIME ZONE 'UTC') AS INTEGER) AS year, count(*) AS rows,
       count(*) FILTER (WHERE defaulted = 1) AS positives,
       count(*) FILTER (WHERE defaulted = 0) AS negatives,
       count(*) FILTER (WHERE defaulted = 1) / count(*) AS default_rate,
       CASE WHEN count(*) FILTER (WHERE defaulted = 1) > 0 THEN
           CAST(count(*) FILTER (WHERE defaulted = 0) AS DOUBLE)
           / count(*) FILTER (WHERE defaulted = 1) END AS neg_per_pos
FROM ({DISTINCT_APPLICATIONS_SQL}) WHERE defaulted IS NOT NULL GROUP BY 1
"""

_PD_SQL = ("1.0 / (1.0 + exp(-(0.007 * (680.0 - bureau_score) + 3.5 * dti - 0.0001 * income)))")


def formula_pd(spark: SparkSession, source_dir: str) -> DataFrame:
    """Formula PD of every application from the fixed logistic formula."""
    apps = distinct_applications(spark, source_dir)
    return apps.select("application_id", formula_pd_col().alias("pd"))


FORMULA_PD_SQL = f"SELECT application_id, {_PD_SQL} AS pd FROM ({DISTINCT_APPLICATIONS_SQL})"


def formula_labels(apps: DataFrame, seed: int = 42, sigma: float = 0.15, cutoff: float = 0.82) -> DataFrame:
    """Formula PD plus keyed Gaussian noise, clipped to [0, 1], thresholded."""
    scored = apps.filter(
        F.col("bureau_score").isNotNull() & F.col("dti").isNotNull() & F.col("income").isNotNull()
    ).select("application_id", formula_pd_col().alias("pd"))
    noisy = clip(F.col("pd") + F.lit(float(sigma)) * keyed_normal(seed, "noise", "application_id"), 0.0, 1.0)
    return scored.withColumn("noisy_pd", noisy).withColumn("label", threshold_label("noisy_pd", cutoff))


def formula_pd_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return formula_labels(distinct_applications(spark, source_dir))


def _u_sql(tag: str, key: str, seed: int = 42) -> str:
    return (f"((CAST(('0x' || substr(md5('{seed}:{tag}:' || CAST({key} AS VARCHAR)), 1, 13)) AS BIGINT)"
            f" + 0.5) / 4503599627370496.0)")


FORMULA_PD_LABELS_SQL = f"""
WITH s AS (
    SELECT application_id, {_PD_SQL} AS pd,
           sqrt(-2.0 * ln({_u_sql('noise1', 'application_id')}))
               * cos(2.0 * pi() * {_u_sql('noise2', 'application_id')}) AS z
    FROM ({DISTINCT_APPLICATIONS_SQL})
    WHERE bureau_score IS NOT NULL AND dti IS NOT NULL AND income IS NOT NULL),
n AS (SELECT application_id, pd, pd + 0.15 * z AS raw FROM s)
SELECT application_id, pd,
       CASE WHEN raw < 0 THEN 0.0 WHEN raw > 1 THEN 1.0 ELSE raw END AS noisy_pd,
       CAST(CASE WHEN raw < 0 THEN 0.0 WHEN raw > 1 THEN 1.0 ELSE raw END > 0.82 AS INTEGER) AS label
FROM n
"""


def stratified_split(spark: SparkSession, source_dir: str, test_size: float = 0.3, seed: int = 42) -> DataFrame:
    """Exact-size, class-preserving train/test split of the development sample."""
    split = split_development(development_applications(spark, source_dir), test_size, seed)
    return split.select("application_id", "defaulted", "split")


def bernoulli_split(spark: SparkSession, source_dir: str, train: float = 0.8, seed: int = 42) -> DataFrame:
    """Independent 80/20 draw per current macro series point."""
    points = read_current_series(spark, source_dir)
    return bernoulli_split_op(points, ["series_id", "period"], train, seed).select("series_id", "period", "split")


BERNOULLI_SPLIT_SQL = f"""
SELECT series_id, period,
       CASE WHEN ((CAST(('0x' || substr(md5('42:split:' || CAST(series_id AS VARCHAR) || ':'
                  || CAST(period AS VARCHAR)), 1, 13)) AS BIGINT) + 0.5) / 4503599627370496.0) <= 0.8
            THEN 'train' ELSE 'test' END AS split
FROM ({CURRENT_SERIES_SQL})
"""


def undersample_negatives(spark: SparkSession, source_dir: str, ratio: int = 2, seed: int = 42) -> DataFrame:
    """Training rows rebalanced to ``ratio`` non-defaults per default."""
    train = split_development(development_applications(spark, source_dir)).filter(F.col("split") == "train")
    kept = undersample(train, "application_id", "defaulted", ratio, seed)
    return kept.select("application_id", *FEATURES, "defaulted")


def seeded_shuffle(spark: SparkSession, source_dir: str, seed: int = 42) -> DataFrame:
    """A seeded permutation of the distinct applications."""
    ids = distinct_applications(spark, source_dir).select("application_id")
    return seeded_positions(ids, "application_id", seed)


SEEDED_SHUFFLE_SQL = f"""
SELECT application_id,
       row_number() OVER (ORDER BY {_u_sql('shuffle', 'application_id')}, application_id) AS position
FROM (SELECT DISTINCT application_id FROM applications)
"""


def class_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    return class_weights_op(development(development_applications(spark, source_dir)), "defaulted")


CLASS_WEIGHTS_SQL = f"""
WITH d AS (SELECT * FROM ({DISTINCT_APPLICATIONS_SQL})
           WHERE defaulted IS NOT NULL AND applied_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'),
c AS (SELECT k.defaulted, (SELECT count(*) FROM d WHERE d.defaulted = k.defaulted) AS rows
      FROM (VALUES (0), (1)) k(defaulted))
SELECT CAST(defaulted AS INTEGER) AS defaulted, rows,
       CASE WHEN rows > 0 THEN (SELECT count(*) FROM d) / (2.0 * rows) END AS balanced,
       CASE WHEN rows > 0 AND defaulted = 1 THEN
                CAST((SELECT count(*) FROM d WHERE defaulted = 0) AS DOUBLE) / rows
            WHEN rows > 0 THEN 1.0 END AS positive_ratio
FROM c
"""


def feature_values(apps: DataFrame, keep=("application_id",)) -> DataFrame:
    """Long form (keep..., feature, value) of the five applicant features."""
    keep = list(keep)
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in FEATURES])
    return apps.select(*keep, F.explode(pairs).alias("_f")).select(*keep, "_f.feature", "_f.value")


def feature_histogram(spark: SparkSession, source_dir: str, bins: int = 40) -> DataFrame:
    """Equal-width histograms of each feature, development against out of
    time, on common edges from the feature's minimum to maximum."""
    apps = matured(distinct_applications(spark, source_dir))
    sample = (
        F.when(F.col("applied_at") < utc_instant(DEV_END), F.lit("development"))
        .when(F.col("applied_at") < utc_instant(OOT_END), F.lit("out_of_time"))
    )
    labelled = apps.withColumn("sample", sample).filter(F.col("sample").isNotNull())
    long = feature_values(labelled, keep=["sample"])
    return equal_width_histogram(long, "value", ["feature", "sample"], bins, range_by=["feature"])


_FEATURE_LONG_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS feature, sample, {f} AS value FROM a WHERE {f} IS NOT NULL" for f in FEATURES
)

FEATURE_HISTOGRAM_SQL = histogram_sql(
    f"""WITH a AS (
        SELECT *, CASE WHEN applied_at < TIMESTAMPTZ '2025-01-01 00:00:00+00' THEN 'development'
                       WHEN applied_at < TIMESTAMPTZ '2026-01-01 00:00:00+00' THEN 'out_of_time' END AS sample
        FROM ({DISTINCT_APPLICATIONS_SQL}) WHERE defaulted IS NOT NULL)
    SELECT * FROM ({_FEATURE_LONG_SQL}) WHERE sample IS NOT NULL""",
    ["feature", "sample"], 40, range_by=["feature"],
)


# ------------------------------------------------------ variable selection

def variance_inflation(df: DataFrame, features: Sequence[str]) -> dict[str, float | None]:
    """Per feature, 1 / (1 - R squared) of its linear fit on the others, over
    rows that have them all.  None for a constant feature, and for every feature
    when the others that vary are exactly collinear.

    These are the diagonal of the inverse correlation matrix, so one aggregation
    gives all fits."""
    complete = df.select(*features).dropna()
    means = complete.agg(*[F.avg(f).alias(f) for f in features], *[F.min(f).alias(f"_min_{f}") for f in features],
                         *[F.max(f).alias(f"_max_{f}") for f in features]).first()
    vary = [f for f in features if means[f] is not None and means[f"_min_{f}"] < means[f"_max_{f}"]]
    out: dict[str, float | None] = dict.fromkeys(features)
    if not vary:
        return out
    scaled = {f: (F.col(f) - F.lit(means[f])) / F.lit(means[f"_max_{f}"] - means[f"_min_{f}"]) for f in vary}
    pairs = [(a, b) for i, a in enumerate(vary) for b in vary[i:]]
    sums = complete.agg(*[F.sum(scaled[a] * scaled[b]) for a, b in pairs]).first()
    products = np.zeros((len(vary), len(vary)))
    for (a, b), value in zip(pairs, sums):
        i, j = vary.index(a), vary.index(b)
        products[i, j] = products[j, i] = value
    size = np.sqrt(np.diag(products))
    correlation = products / np.outer(size, size)
    if np.linalg.eigvalsh(correlation)[0] > 1e-12:
        out.update(zip(vary, np.maximum(np.diag(np.linalg.inv(correlation)), 1.0).tolist()))
    return out


def feature_screening(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per applicant feature of the development sample: the share of rows without
    it, its Gini alone (negative when risk falls as it rises), and its variance
    inflation factor."""
    apps = written(development_applications(spark, source_dir).select("application_id", *FEATURES, "defaulted"), "feature_screening")
    long = apps.unpivot(["application_id", "defaulted"], list(FEATURES), "feature", "value")
    missing = long.groupBy("feature").agg(F.avg(F.col("value").isNull().cast("double")).alias("missing_share"))
    ginis = discrimination(long.where(F.col("value").isNotNull()), "value", "defaulted", by=["feature"])
    vif = spark.createDataFrame(list(variance_inflation(apps, FEATURES).items()), "feature string, vif double")
    return vif.join(missing, "feature", "left").join(ginis.select("feature", "gini"), "feature", "left").select(
        "feature", "missing_share", "gini", "vif")
