"""Session-level helpers: the shared working folder and recommended settings."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Settings the jobs are designed for.  Adaptive execution coalesces small
# shuffle partitions and splits skewed join partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def shared_dir(spark: SparkSession) -> str:
    """Folder visible to every executor: ``spark.checkpoint.dir``, else the
    context's checkpoint folder, else one below ``spark.sql.warehouse.dir``.

    Jobs write intermediate and result tables below it and use it for
    ``DataFrame.checkpoint``.
    """
    sc = spark.sparkContext
    configured = (
        spark.conf.get("spark.checkpoint.dir", None)
        or sc.getConf().get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
        or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/riskspark/{job}/{uuid.uuid4().hex}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def at_once(spark: SparkSession, jobs: dict[str, Callable[[], Any]]) -> dict[str, Any]:
    """The results of independent functions that start Spark jobs, each run in a
    thread of its own, so that small jobs of one fill cores the others leave idle."""
    with ThreadPoolExecutor(max(1, len(jobs))) as pool:
        started = {name: pool.submit(inheritable_thread_target(spark)(job)) for name, job in jobs.items()}
        return {name: future.result() for name, future in started.items()}
