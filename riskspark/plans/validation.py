"""Validation and monitoring of the production models' scores.

The score log is reduced to the latest score per (application, model) and
joined to the distinct applications once.  Every metric then runs for all
models (and channels, samples or months) in one pass: ROC points, AUC and KS
come from one row per distinct score and group (``operators.metrics``), PSI
from quantile edges of the development sample (``operators.psi``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskspark.functions.columns import trim_lower, utc_instant, utc_month_label
from riskspark.operators.histogram import equal_width_histogram, histogram_sql
from riskspark.operators.metrics import (
    binned_auc,
    confusion,
    discrimination,
    roc_points,
    stability_status,
)
from riskspark.operators.psi import ZERO_SHARE, psi, psi_status
from riskspark.operators.quantiles import approx_quantiles, exact_quantiles
from riskspark.operators.ranking import join_groups, running_sums, written
from riskspark.plans.applicants import DEV_END, OOT_END, development_applications, feature_values
from riskspark.plans.common import DISTINCT_APPLICATIONS_SQL, LATEST_SCORES_SQL, output_dir, write_table
from riskspark.sources.schemas import FEATURES
from riskspark.sources.tables import distinct_applications, read_latest_scores, read_table

PRODUCTION_MODELS = ("pd_gbt_v3", "pd_forest_v2", "pd_mono_v1")


# ------------------------------------------------------------ inputs

def scores_with_applications(spark: SparkSession, source_dir: str, where=None) -> DataFrame:
    """Latest non-null score per (application, model) with the application's
    label, channel and application time; ``where`` filters the applications
    at the scan."""
    scores = read_latest_scores(spark, source_dir).select("application_id", "model_name", "pd")
    apps = distinct_applications(spark, source_dir, where=where).select(
        "application_id", "defaulted", "channel", "applied_at")
    return scores.join(apps, "application_id", "inner")


def _before_2026():
    return F.col("applied_at") < utc_instant(OOT_END)


def _dev(df: DataFrame) -> DataFrame:
    return df.filter(F.col("applied_at") < utc_instant(DEV_END))


def _oot(df: DataFrame) -> DataFrame:
    return df.filter((F.col("applied_at") >= utc_instant(DEV_END)) & (F.col("applied_at") < utc_instant(OOT_END)))


def evaluation_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of matured development applications (the sample is filtered
    at the applications scan)."""
    scores = read_latest_scores(spark, source_dir).select("application_id", "model_name", "pd")
    apps = development_applications(spark, source_dir).select("application_id", "defaulted", "channel", "applied_at")
    return scores.join(apps, "application_id", "inner")


_SCORED_APPS_SQL = f"""
    SELECT s.application_id, s.model_name, s.pd, a.defaulted, a.channel, a.applied_at
    FROM ({LATEST_SCORES_SQL}) s JOIN ({DISTINCT_APPLICATIONS_SQL}) a USING (application_id)
    WHERE s.pd IS NOT NULL
"""
_DEV_TS = "TIMESTAMPTZ '2025-01-01 00:00:00+00'"
_OOT_TS = "TIMESTAMPTZ '2026-01-01 00:00:00+00'"
_EVAL_SQL = f"SELECT * FROM ({_SCORED_APPS_SQL}) WHERE defaulted IS NOT NULL AND applied_at < {_DEV_TS}"


def _auc_sql(rows_sql: str, by: str) -> str:
    """DuckDB text: rows, positives, auc (ties half), ks and ks_threshold per ``by``."""
    return f"""
    WITH r AS ({rows_sql}),
    g AS (SELECT {by}, pd AS t, count(*) FILTER (WHERE defaulted = 1) AS pos,
                 count(*) FILTER (WHERE defaulted = 0) AS neg FROM r GROUP BY ALL),
    c AS (SELECT *, sum(pos) OVER w AS pos_ge, sum(neg) OVER w AS neg_ge,
                 sum(pos) OVER (PARTITION BY {by}) AS P, sum(neg) OVER (PARTITION BY {by}) AS N
          FROM g WINDOW w AS (PARTITION BY {by} ORDER BY t DESC
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
    k0 AS (SELECT *, pos_ge * N - neg_ge * P AS gap, neg * (2 * (pos_ge - pos) + pos) AS num FROM c),
    k AS (SELECT *, max(gap) OVER (PARTITION BY {by}) AS max_gap FROM k0)
    SELECT {by}, CAST(sum(pos + neg) AS BIGINT) AS rows, CAST(max(P) AS BIGINT) AS positives,
           CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(num) / (2.0 * max(P) * max(N)) END AS auc,
           CASE WHEN max(P) > 0 AND max(N) > 0 THEN max(gap) / (max(P) * max(N)) END AS ks,
           CASE WHEN max(P) > 0 AND max(N) > 0 THEN max(t) FILTER (WHERE gap = max_gap) END AS ks_threshold
    FROM k GROUP BY ALL"""


# ------------------------------------------------------------ ROC and metrics

def roc_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every ROC point of each production model, plus the origin."""
    return roc_points(evaluation_rows(spark, source_dir), "pd", "defaulted", by=["model_name"])


ROC_CURVE_SQL = f"""
WITH r AS ({_EVAL_SQL}),
g AS (SELECT model_name, pd AS t, count(*) FILTER (WHERE defaulted = 1) AS pos,
             count(*) FILTER (WHERE defaulted = 0) AS neg FROM r GROUP BY ALL),
c AS (SELECT model_name, t,
             sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
             sum(pos) OVER (PARTITION BY model_name) AS P, sum(neg) OVER (PARTITION BY model_name) AS N
      FROM g WINDOW w AS (PARTITION BY model_name ORDER BY t DESC
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
o AS (SELECT model_name, t, tp, fp, P, N FROM c
      UNION ALL SELECT model_name, NULL, 0, 0, max(P), max(N) FROM c GROUP BY model_name)
SELECT model_name, t AS threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
       CASE WHEN P > 0 AND N > 0 THEN tp / P END AS tpr,
       CASE WHEN P > 0 AND N > 0 THEN fp / N END AS fpr,
       CASE WHEN P > 0 AND N > 0 THEN tp / P - fp / N END AS gap
FROM o
"""


def discrimination_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """AUC, Gini, KS and the KS threshold of each production model."""
    m = discrimination(evaluation_rows(spark, source_dir), "pd", "defaulted", by=["model_name"])
    return m.select("model_name", "rows", "auc", "gini", "ks", "ks_threshold")


DISCRIMINATION_METRICS_SQL = f"""
SELECT model_name, rows, auc, 2 * auc - 1 AS gini, ks, ks_threshold
FROM ({_auc_sql(_EVAL_SQL, 'model_name')})
"""


def acceptance(metrics: DataFrame, min_gini: float = 0.40, min_ks: float = 0.30,
               min_auc: float = 0.70) -> DataFrame:
    """Pass/fail flags: Gini and KS at or above their thresholds; AUC above
    its threshold is advisory only."""
    gini_ok = F.col("gini") >= F.lit(min_gini)
    ks_ok = F.col("ks") >= F.lit(min_ks)
    return metrics.select(
        "model_name", "auc", "gini", "ks",
        gini_ok.alias("gini_ok"), ks_ok.alias("ks_ok"),
        (F.col("auc") > F.lit(min_auc)).alias("auc_ok"),
        (gini_ok & ks_ok).alias("passed"),
    )


def validation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pass or fail each production model on Gini >= 0.40 and KS >= 0.30."""
    return acceptance(discrimination(evaluation_rows(spark, source_dir), "pd", "defaulted", by=["model_name"]))


VALIDATION_REPORT_SQL = f"""
WITH m AS (SELECT model_name, auc, 2 * auc - 1 AS gini, ks FROM ({_auc_sql(_EVAL_SQL, 'model_name')}))
SELECT model_name, auc, gini, ks, gini >= 0.40 AS gini_ok, ks >= 0.30 AS ks_ok, auc > 0.70 AS auc_ok,
       gini >= 0.40 AND ks >= 0.30 AS passed
FROM m
"""


def confusion_matrix(spark: SparkSession, source_dir: str, cutoff: float = 0.5) -> DataFrame:
    """Confusion counts, precision and recall of each model at a PD cutoff."""
    return confusion(evaluation_rows(spark, source_dir), "pd", "defaulted", cutoff, by=["model_name"])


CONFUSION_MATRIX_SQL = f"""
WITH r AS ({_EVAL_SQL}),
c AS (SELECT model_name,
             count(*) FILTER (WHERE pd > 0.5 AND defaulted = 1) AS tp,
             count(*) FILTER (WHERE pd > 0.5 AND defaulted <> 1) AS fp,
             count(*) FILTER (WHERE NOT pd > 0.5 AND defaulted <> 1) AS tn,
             count(*) FILTER (WHERE NOT pd > 0.5 AND defaulted = 1) AS fn
      FROM r GROUP BY model_name)
SELECT model_name, tp, fp, tn, fn,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
FROM c
"""


def gini_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """AUC and Gini of each model within each (normalised) application channel."""
    rows = evaluation_rows(spark, source_dir).withColumn("channel", trim_lower("channel"))
    m = discrimination(rows, "pd", "defaulted", by=["model_name", "channel"])
    return m.select("model_name", "channel", "rows", "positives", "auc", "gini")


GINI_BY_CHANNEL_SQL = f"""
SELECT model_name, channel, rows, positives, auc, 2 * auc - 1 AS gini
FROM ({_auc_sql(f'''SELECT * REPLACE (lower(regexp_replace(channel, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g'))
                                        AS channel) FROM ({_EVAL_SQL})''', 'model_name, channel')})
"""


def champion_selection(spark: SparkSession, source_dir: str,
                       candidates: Sequence[str] = PRODUCTION_MODELS) -> DataFrame:
    """Rank the candidate models in the score log by development Gini; the first
    listed wins a tie.  A model without a matured development score has no Gini and
    comes last."""
    candidates = list(candidates)
    listed = F.col("model_name").isin(candidates)
    measured = discrimination(evaluation_rows(spark, source_dir).filter(listed), "pd", "defaulted", by=["model_name"])
    m = read_table(spark, source_dir, "score_log").filter(listed).select("model_name").distinct().join(measured, "model_name", "left")
    position = F.array_position(F.array(*[F.lit(c) for c in candidates]), F.col("model_name"))
    # One row per candidate model: a window over the whole table is safe here.
    w = Window.partitionBy(F.lit(0)).orderBy(F.desc_nulls_last("gini"), position)
    ranked = m.select("model_name", "gini", F.row_number().over(w).cast("int").alias("rank"))
    return ranked.withColumn("champion", F.col("rank") == 1)


CHAMPION_SELECTION_SQL = f"""
WITH m AS (SELECT model_name, 2 * auc - 1 AS gini
           FROM (SELECT DISTINCT model_name FROM score_log) LEFT JOIN ({_auc_sql(_EVAL_SQL, 'model_name')}) USING (model_name)
           WHERE model_name IN ('pd_gbt_v3', 'pd_forest_v2', 'pd_mono_v1')),
r AS (SELECT model_name, gini,
             CAST(row_number() OVER (ORDER BY gini DESC NULLS LAST,
                  list_position(['pd_gbt_v3', 'pd_forest_v2', 'pd_mono_v1'], model_name)) AS INTEGER) AS rank
      FROM m)
SELECT model_name, gini, rank, rank = 1 AS champion FROM r
"""


def approx_auc(spark: SparkSession, source_dir: str, bins: int = 1 << 16) -> DataFrame:
    """AUC and Gini of each model from scores binned to 2^16 levels; the
    working table is one row per model and occupied bin."""
    return binned_auc(evaluation_rows(spark, source_dir), "pd", "defaulted", by=["model_name"], bins=bins)


# ------------------------------------------------------------ backtests

def backtest(in_time: DataFrame, out_of_time: DataFrame, score: str, label: str,
             by: Sequence[str]) -> DataFrame:
    """Gini on two samples, the percent drop and a stability verdict."""
    by = list(by)
    tagged = in_time.withColumn("_sample", F.lit("dev")).unionByName(
        out_of_time.withColumn("_sample", F.lit("oot")))
    m = discrimination(tagged, score, label, by=[*by, "_sample"])
    wide = m.groupBy(*by).agg(
        F.max(F.when(F.col("_sample") == "dev", F.col("gini"))).alias("gini_dev"),
        F.max(F.when(F.col("_sample") == "oot", F.col("gini"))).alias("gini_oot"),
    )
    deg = F.when(F.col("gini_dev") != 0, (F.col("gini_dev") - F.col("gini_oot")) / F.col("gini_dev") * F.lit(100.0))
    return wide.withColumn("degradation_pct", deg).withColumn("status", stability_status("degradation_pct"))


def oot_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Development against out-of-time Gini of each production model."""
    rows = scores_with_applications(spark, source_dir, where=_before_2026() & F.col("defaulted").isNotNull())
    out = backtest(_dev(rows), _oot(rows), "pd", "defaulted", by=["model_name"])
    return out.select("model_name", "gini_dev", "gini_oot", "degradation_pct", "status")


OOT_BACKTEST_SQL = f"""
WITH r AS (SELECT *, CASE WHEN applied_at < {_DEV_TS} THEN 'dev'
                          WHEN applied_at < {_OOT_TS} THEN 'oot' END AS sample
           FROM ({_SCORED_APPS_SQL}) WHERE defaulted IS NOT NULL),
m AS ({_auc_sql("SELECT * FROM r WHERE sample IS NOT NULL", 'model_name, sample')}),
w AS (SELECT model_name, max(2 * auc - 1) FILTER (WHERE sample = 'dev') AS gini_dev,
             max(2 * auc - 1) FILTER (WHERE sample = 'oot') AS gini_oot FROM m GROUP BY model_name),
d AS (SELECT *, CASE WHEN gini_dev <> 0 THEN (gini_dev - gini_oot) / gini_dev * 100.0 END AS degradation_pct
      FROM w)
SELECT *, CASE WHEN degradation_pct < 10 THEN 'robust' WHEN degradation_pct < 20 THEN 'monitor'
               WHEN degradation_pct IS NOT NULL THEN 'unstable' END AS status
FROM d
"""


# ------------------------------------------------------------ stability

def _psi_sql(expected_sql: str, actual_sql: str, by: str, actual_by: str = "") -> str:
    """DuckDB text of the PSI over relations with columns (by..., value)."""
    abys = f"{by}, {actual_by}" if actual_by else by
    return f"""
    WITH e AS ({expected_sql}), a AS ({actual_sql}),
    q AS (SELECT {by}, quantile_cont(value, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS edges
          FROM e GROUP BY ALL),
    eb AS (SELECT {by}, len(list_filter(q.edges, lambda x: x <= e.value)) AS bin
           FROM e JOIN q USING ({by})),
    ab AS (SELECT {abys}, len(list_filter(q.edges, lambda x: x <= a.value)) AS bin
           FROM a JOIN q USING ({by})),
    ec AS (SELECT {by}, bin, count(*) AS c FROM eb GROUP BY ALL),
    es AS (SELECT {by}, bin, c / sum(c) OVER (PARTITION BY {by}) AS e FROM ec),
    tot AS (SELECT {abys}, count(*) AS rows FROM ab GROUP BY ALL),
    ac AS (SELECT {abys}, bin, count(*) AS c FROM ab GROUP BY ALL),
    grid AS (SELECT tot.*, b.bin FROM tot CROSS JOIN range(0, 10) b(bin)),
    f AS (SELECT grid.*, coalesce(ac.c, 0) / grid.rows AS a_share, coalesce(es.e, 0) AS e_share
          FROM grid LEFT JOIN ac USING ({abys}, bin) LEFT JOIN es USING ({by}, bin)),
    t AS (SELECT *, CASE WHEN a_share = 0 THEN 0.0001 ELSE a_share END AS a2,
                    CASE WHEN e_share = 0 THEN 0.0001 ELSE e_share END AS e2 FROM f)
    SELECT {abys}, max(rows) AS rows, sum((a2 - e2) * ln(a2 / e2)) AS psi FROM t GROUP BY ALL"""


def _status_sql(p: str) -> str:
    return (f"CASE WHEN {p} < 0.10 THEN 'stable' WHEN {p} < 0.25 THEN 'warning' "
            f"WHEN {p} IS NOT NULL THEN 'recalibrate' END")


def score_psi(spark: SparkSession, source_dir: str) -> DataFrame:
    """PSI of each model's out-of-time scores against its development scores."""
    rows = written(scores_with_applications(spark, source_dir, where=_before_2026()).select("model_name", "pd", "applied_at"), "scored_applications")
    out = psi(_dev(rows), _oot(rows), "pd", by=["model_name"])
    return out.select("model_name", "psi", psi_status("psi").alias("status"))


SCORE_PSI_SQL = f"""
SELECT model_name, psi, {_status_sql('psi')} AS status FROM ({_psi_sql(
    f"SELECT model_name, pd AS value FROM ({_SCORED_APPS_SQL}) WHERE applied_at < {_DEV_TS}",
    f"SELECT model_name, pd AS value FROM ({_SCORED_APPS_SQL}) "
    f"WHERE applied_at >= {_DEV_TS} AND applied_at < {_OOT_TS}",
    'model_name')})
"""


def _feature_long(apps: DataFrame, keep: Sequence[str]) -> DataFrame:
    return feature_values(apps, keep=list(keep)).filter(F.col("value").isNotNull())


def feature_psi(spark: SparkSession, source_dir: str) -> DataFrame:
    """PSI of each applicant feature, 2025 applications against development."""
    apps = written(distinct_applications(spark, source_dir, where=_before_2026()).select("applied_at", *FEATURES), "applicants")
    out = psi(_feature_long(_dev(apps), ["applied_at"]), _feature_long(_oot(apps), ["applied_at"]),
              "value", by=["feature"])
    return out.select("feature", "psi", psi_status("psi").alias("status"))


def _feature_long_sql(where: str, extra: str = "") -> str:
    return " UNION ALL ".join(
        f"SELECT '{f}' AS feature{extra}, {f} AS value FROM ({DISTINCT_APPLICATIONS_SQL}) "
        f"WHERE {f} IS NOT NULL AND {where}" for f in FEATURES)


FEATURE_PSI_SQL = f"""
SELECT feature, psi, {_status_sql('psi')} AS status FROM ({_psi_sql(
    _feature_long_sql(f"applied_at < {_DEV_TS}"),
    _feature_long_sql(f"applied_at >= {_DEV_TS} AND applied_at < {_OOT_TS}"),
    'feature')})
"""


def feature_psi_monthly(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Monthly PSI of each applicant feature against development, written
    as a drift table with one partition per month."""
    apps = written(distinct_applications(spark, source_dir).select("applied_at", *FEATURES), "applicants")
    actual = apps.filter(F.col("applied_at") >= utc_instant(DEV_END)).withColumn(
        "month", utc_month_label("applied_at"))
    out = psi(_feature_long(_dev(apps), []), _feature_long(actual, ["month"]), "value",
              by=["feature"], actual_by=["month"])
    table = out.select("feature", "month", "rows", "psi", psi_status("psi").alias("status"))
    path = output_dir(spark, "feature_psi_monthly", target_dir)
    return write_table(table.repartition("month"), path, partition_by=["month"])


FEATURE_PSI_MONTHLY_SQL = f"""
SELECT feature, month, rows, psi, {_status_sql('psi')} AS status FROM ({_psi_sql(
    _feature_long_sql(f"applied_at < {_DEV_TS}"),
    _feature_long_sql(f"applied_at >= {_DEV_TS}",
                      ", strftime(applied_at AT TIME ZONE 'UTC', '%Y-%m') AS month"),
    'feature', 'month')})
"""


def monitoring_report(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Per model and month from 2025: scored rows, PSI against development
    and Gini on the month's matured applications; one partition per month."""
    rows = written(scores_with_applications(spark, source_dir).select("model_name", "pd", "applied_at", "defaulted"), "scored_applications")
    monthly = rows.filter(F.col("applied_at") >= utc_instant(DEV_END)).withColumn(
        "month", utc_month_label("applied_at"))
    stab = psi(_dev(rows), monthly, "pd", by=["model_name"], actual_by=["month"])
    disc = discrimination(monthly.filter(F.col("defaulted").isNotNull()), "pd", "defaulted",
                          by=["model_name", "month"]).select("model_name", "month", "gini")
    table = stab.join(disc, ["model_name", "month"], "left").select(
        "model_name", "month", "rows", "psi", psi_status("psi").alias("psi_status"), "gini")
    path = output_dir(spark, "monitoring_report", target_dir)
    return write_table(table.repartition("month"), path, partition_by=["month"])


MONITORING_REPORT_SQL = f"""
WITH p AS ({_psi_sql(
    f"SELECT model_name, pd AS value FROM ({_SCORED_APPS_SQL}) WHERE applied_at < {_DEV_TS}",
    f"SELECT model_name, strftime(applied_at AT TIME ZONE 'UTC', '%Y-%m') AS month, pd AS value "
    f"FROM ({_SCORED_APPS_SQL}) WHERE applied_at >= {_DEV_TS}",
    'model_name', 'month')}),
g AS ({_auc_sql(f"SELECT *, strftime(applied_at AT TIME ZONE 'UTC', '%Y-%m') AS month "
                f"FROM ({_SCORED_APPS_SQL}) WHERE applied_at >= {_DEV_TS} AND defaulted IS NOT NULL",
                'model_name, month')})
SELECT p.model_name, p.month, p.rows, p.psi, {_status_sql('p.psi')} AS psi_status, 2 * g.auc - 1 AS gini
FROM p LEFT JOIN g USING (model_name, month)
"""


def score_sketches(rows: DataFrame, size: int) -> DataFrame:
    """(model_name, month, rows, sketch): the month's PDs in a quantile sketch, from
    which any share below a value can be read.  Tables of different months add up."""
    return rows.where(~F.isnan("pd")).groupBy("model_name", utc_month_label("applied_at").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.kll_sketch_agg_double("pd", F.lit(size)).alias("sketch"))


def drift_of_sketches(sketches: DataFrame, expected_until: str = DEV_END, buckets: int = 10) -> DataFrame:
    """PSI of each model's months from ``expected_until`` on against all earlier ones."""
    before = F.col("month") < expected_until[:7]
    inner = F.array(*[F.lit(k / buckets) for k in range(1, buckets)])
    merged = sketches.where(before).groupBy("model_name").agg(F.kll_merge_agg_double("sketch").alias("_all"))
    edges = merged.select("model_name", F.kll_sketch_get_quantile_double("_all", inner).alias("edges")).collect()  # a row per model

    def shares(sketch: str, at: list[float]):  # of each bin, from the shares below its edges
        upto = F.concat(F.array(F.lit(0.0)), F.kll_sketch_get_rank_double(sketch, F.array(*map(F.lit, at))), F.array(F.lit(1.0)))
        own = F.zip_with(F.slice(upto, 2, buckets), F.slice(upto, 1, buckets), lambda b, a: b - a)
        return F.transform(own, lambda share: F.when(share <= 0, F.lit(ZERO_SHARE)).otherwise(share))

    both = sketches.where(~before).join(merged, "model_name", "left")
    drift = F.lit(None).cast("double")  # of a model without earlier months
    for r in edges:
        terms = F.zip_with(shares("sketch", r["edges"]), shares("_all", r["edges"]), lambda a, e: (a - e) * F.log(a / e))
        drift = F.when(F.col("model_name") == r["model_name"], F.aggregate(terms, F.lit(0.0), lambda total, x: total + x)).otherwise(drift)
    return both.select("model_name", "month", "rows", drift.alias("psi_approx")).withColumn("status", psi_status("psi_approx"))


def score_drift_sketches(spark: SparkSession, source_dir: str, target_dir: str | None = None, size: int = 4000) -> DataFrame:
    """Monthly drift of each production model from stored sketches of its scores.

    A sketch takes a few kilobytes for any number of scores, and a new month is
    compared with history by its own alone.  Edges are actual scores and off by less
    than 0.1% of the rows, so in a month of few scores one of them may change its bin."""
    out = output_dir(spark, "score_drift_sketches", target_dir)
    return drift_of_sketches(write_table(score_sketches(scores_with_applications(spark, source_dir), size), f"{out}/sketches"))


# ------------------------------------------------------------ distributions

def latest_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_latest_scores(spark, source_dir).select("application_id", "model_name", "pd")


_LATEST_NON_NULL_SQL = f"SELECT model_name, pd AS value FROM ({LATEST_SCORES_SQL}) WHERE pd IS NOT NULL"


def pd_histogram(spark: SparkSession, source_dir: str, bins: int = 40) -> DataFrame:
    """Equal-width histogram of each model's PDs, empty bins included."""
    return equal_width_histogram(latest_model_scores(spark, source_dir), "pd", ["model_name"], bins)


PD_HISTOGRAM_SQL = histogram_sql(_LATEST_NON_NULL_SQL, ["model_name"], 40)


def score_deciles(spark: SparkSession, source_dir: str, buckets: int = 10) -> DataFrame:
    """Exact interpolated decile edges (q 0 to 10) of each model's PDs."""
    from fractions import Fraction
    probs = [Fraction(i, buckets) for i in range(buckets + 1)]
    return exact_quantiles(latest_model_scores(spark, source_dir), "pd", ["model_name"], probs)


SCORE_DECILES_SQL = f"""
WITH q AS (SELECT model_name, quantile_cont(value, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]) AS e
           FROM ({_LATEST_NON_NULL_SQL}) GROUP BY model_name)
SELECT model_name, CAST(i - 1 AS INTEGER) AS q, e[i] AS edge FROM q, range(1, 12) r(i)
"""


def approx_score_deciles(spark: SparkSession, source_dir: str, buckets: int = 10,
                         accuracy: int = 10000) -> DataFrame:
    """Decile edges (q 1 to 9) from a mergeable quantile sketch: one pass,
    with a rank error of at most n / ``accuracy``."""
    probs = [i / buckets for i in range(1, buckets)]
    out = approx_quantiles(latest_model_scores(spark, source_dir), "pd", ["model_name"], probs, accuracy)
    return out.select("model_name", (F.col("q") + 1).cast("int").alias("q"), "edge")


def score_calibration(spark: SparkSession, source_dir: str, buckets: int = 10) -> DataFrame:
    """Observed default rate against mean PD in each score decile of every model.

    Decile 1 holds the lowest PDs, and equal PDs share a decile.  ``gap`` is above 0
    where a model understates the risk.
    """
    scored = scores_with_applications(spark, source_dir).where(F.col("defaulted").isNotNull() & ~F.isnan("pd"))
    counts = scored.groupBy("model_name", "pd").agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col("defaulted") == 1).alias("_bad"))
    ranked = running_sums(counts, "pd", ["_n"], ["model_name"])
    ranked = join_groups(ranked, ranked.groupBy("model_name").agg(F.max("_n_cum").alias("_all")), ["model_name"])
    decile = F.floor(buckets * (F.col("_n_cum") - F.col("_n")) / F.col("_all")) + 1
    out = ranked.groupBy("model_name", decile.cast("int").alias("decile")).agg(
        F.sum("_n").alias("rows"), F.sum("_bad").alias("defaults"), (F.sum(F.col("pd") * F.col("_n")) / F.sum("_n")).alias("mean_pd"))
    rate = F.col("defaults") / F.col("rows")
    return out.withColumns({"default_rate": rate, "gap": rate - F.col("mean_pd")})


SCORE_CALIBRATION_SQL = f"""
WITH s AS (SELECT * FROM ({_SCORED_APPS_SQL}) WHERE defaulted IS NOT NULL AND NOT isnan(pd)),
d AS (
    SELECT *, CAST(1 + 10 * (rank() OVER (PARTITION BY model_name ORDER BY pd) - 1) // count(*) OVER (PARTITION BY model_name) AS INTEGER) AS decile
    FROM s)
SELECT model_name, decile, count(*) AS rows, count(*) FILTER (defaulted = 1) AS defaults, avg(pd) AS mean_pd,
       count(*) FILTER (defaulted = 1) / count(*) AS default_rate, count(*) FILTER (defaulted = 1) / count(*) - avg(pd) AS gap
FROM d GROUP BY ALL
"""
