"""Small tables and SQL text over named DataFrames."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, rows: Iterable, schema: str, name: str | None = None) -> DataFrame:
    """A typed table from row tuples and a DDL schema, optionally registered
    as a temporary view.  Large inputs belong in files read with
    ``spark.read``; this is for parameters and small lookup tables."""
    df = spark.createDataFrame(list(rows), schema)
    if name:
        df.createOrReplaceTempView(name)
    return df


def query(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Run Spark SQL (CTEs allowed) with each keyword DataFrame visible under
    its name; the statement is planned by Catalyst like any DataFrame."""
    return spark.sql(sql, **tables) if _has_placeholders(sql, tables) else _with_views(spark, sql, tables)


def _has_placeholders(sql: str, tables: dict) -> bool:
    return any("{" + name + "}" in sql for name in tables)


def _with_views(spark: SparkSession, sql: str, tables: dict) -> DataFrame:
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
