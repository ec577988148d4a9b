"""Differences between production models that a decision can rest on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.operators.gini_gap import gini_gap
from riskspark.plans.common import DISTINCT_APPLICATIONS_SQL, LATEST_SCORES_SQL
from riskspark.sources.tables import distinct_applications, read_latest_scores


def gini_gap_significance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gini gap of every two production models on the applications that both have
    scored and whose outcome is known, with its standard error.

    A gap of less than about two standard errors is no reason to replace a model."""
    outcomes = distinct_applications(spark, source_dir, where=F.col("defaulted").isNotNull()).select("application_id", "defaulted")
    scores = read_latest_scores(spark, source_dir).where(~F.isnan("pd")).groupBy("application_id").agg(
        F.sort_array(F.collect_list(F.struct("model_name", "pd"))).alias("scores"))  # one for each model
    pairs = F.flatten(F.transform("scores", lambda a: F.transform(F.filter("scores", lambda b: b["model_name"] > a["model_name"]), lambda b: F.struct(
        a["model_name"].alias("model_a"), b["model_name"].alias("model_b"), a["pd"].alias("pd_a"), b["pd"].alias("pd_b")))))
    rows = scores.where(F.size("scores") > 1).join(outcomes, "application_id").select("defaulted", F.explode(pairs).alias("p")).select("defaulted", "p.*")
    return gini_gap(rows, "pd_a", "pd_b", "defaulted", by=["model_a", "model_b"])


GINI_GAP_SIGNIFICANCE_SQL = f"""
WITH s AS (SELECT l.application_id, l.model_name, l.pd, a.defaulted
           FROM ({LATEST_SCORES_SQL}) l JOIN ({DISTINCT_APPLICATIONS_SQL}) a USING (application_id)
           WHERE l.pd IS NOT NULL AND NOT isnan(l.pd) AND a.defaulted IS NOT NULL),
r AS (SELECT a.model_name AS model_a, b.model_name AS model_b, a.pd AS pa, b.pd AS pb, a.defaulted AS y
      FROM s a JOIN s b ON a.application_id = b.application_id AND a.model_name < b.model_name),
c AS (SELECT *, count(*) FILTER (WHERE y = 1) OVER w AS p, count(*) FILTER (WHERE y = 0) OVER w AS n
      FROM r WINDOW w AS (PARTITION BY model_a, model_b)),
f AS (SELECT model_a, model_b, y, p, n,
             (SELECT avg(CASE WHEN o.pa = c.pa THEN 0.5 WHEN (o.pa < c.pa) = (c.y = 1) THEN 1 ELSE 0 END) FROM r o
              WHERE o.model_a = c.model_a AND o.model_b = c.model_b AND o.y <> c.y) AS va,
             (SELECT avg(CASE WHEN o.pb = c.pb THEN 0.5 WHEN (o.pb < c.pb) = (c.y = 1) THEN 1 ELSE 0 END) FROM r o
              WHERE o.model_a = c.model_a AND o.model_b = c.model_b AND o.y <> c.y) AS vb
      FROM c),
g AS (SELECT model_a, model_b, count(*) AS rows, any_value(p) AS p, any_value(n) AS n,
             2 * avg(va) FILTER (WHERE y = 1) - 1 AS gini_a, 2 * avg(vb) FILTER (WHERE y = 1) - 1 AS gini_b,
             var_samp(va - vb) FILTER (WHERE y = 1) AS vp, var_samp(va - vb) FILTER (WHERE y = 0) AS vn
      FROM f GROUP BY ALL),
h AS (SELECT *, gini_a - gini_b AS gap, CASE WHEN p > 1 AND n > 1 THEN 2 * sqrt(vp / p + vn / n) END AS se FROM g)
SELECT model_a, model_b, rows, gini_a, gini_b, gap, se, CASE WHEN se > 0 THEN gap / se END AS z FROM h
"""
