"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskspark.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet and read again: it runs once, its row order and
    partition numbers are settled, and a lost executor costs no earlier stage."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
