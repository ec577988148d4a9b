"""Connected components of a graph in two alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.llm.stored import stored


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, root) for every node of ``edges`` but the roots themselves; the
    root is the smallest node of its component.

    Each round links every node's larger neighbours to its smallest one, then
    the smaller ones likewise, until nothing changes: a logarithmic number of
    rounds in practice.  Only minima per node are gathered, so a node with very
    many neighbours costs a row each.  Each round is written and read again.
    Nulls, loops and repeated edges are ignored.
    """
    links = stored(edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node > root").distinct(), "links")
    before = None
    while (now := _summary(links)) != before:
        before = now
        both = links.union(links.select("root", "node"))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        # the larger neighbours of a node go to its smallest neighbour or itself
        links = links.withColumnsRenamed({"node": "far", "root": "node"}).join(least, "node").select(F.col("far").alias("node"), F.col("least").alias("root")).distinct()
        # of the smaller neighbours, and the node itself, all go to the smallest
        least = links.groupBy("node").agg(F.min("root").alias("least"))
        near = links.join(least, "node")
        links = stored(near.select(F.col("root").alias("node"), F.col("least").alias("root")).union(least.select("node", "least")).where("node > root").distinct(), "links")
    return links


def _summary(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())
