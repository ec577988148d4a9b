"""Splits a corpus into shards of nearly equal bytes that keep equal texts together.

Groups of equal texts stand in the order of their hash.  The smallest shard
capacity for which that order can be cut into the shards asked for is searched by
bisection.  The driver sees groups summed over ranges of hashes.  It has Spark split
only those ranges in which a shard of a few capacities would end, until no finer
view could lower the capacity, so what it sees hardly grows with the corpus.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskspark.llm.stored import stored

#: Ranges of the first view are 2**-FIRST_BITS of all hashes; each next one takes NEXT_BITS more.
FIRST_BITS, NEXT_BITS = 12, 6
#: Capacities between the bounds known whose cuts the next view settles.
TRIED = 8
#: Bytes that a row takes besides its text.
ROW_BYTES = 8


class Range(NamedTuple):
    """The groups whose hash begins with ``prefix``, a signed number of ``bits`` bits."""

    first: int
    bits: int
    prefix: int
    size: int
    groups: int


def _ranges(groups: DataFrame, bits: int, within: list[Range] = ()) -> list[Range]:
    prefix = lambda b: F.shiftright("hash", 64 - b)
    if within:
        chosen = groups.sparkSession.createDataFrame([(r.prefix,) for r in within], "chosen long")
        groups = groups.join(F.broadcast(chosen), prefix(within[0].bits) == F.col("chosen"), "left_semi")
    rows = groups.groupBy(prefix(bits).alias("prefix")).agg(F.sum("size").alias("size"), F.count("*").alias("groups")).collect()
    return [Range(r["prefix"] << (64 - bits), bits, r["prefix"], r["size"], r["groups"]) for r in rows]


def _cuts(ends: list[int], sizes: list[int], capacity: int, divisible: list[bool] | None = None) -> list[int]:
    """Greedy ends of full shards of at most ``capacity`` bytes.  Ranges marked
    ``divisible`` may be cut anywhere.  Stops where a range alone is too large."""
    cuts, at = [], 0
    while at < ends[-1]:
        k = bisect_right(ends, at + capacity)
        to = ends[k - 1] if k else 0
        if k < len(ends) and divisible and divisible[k]:
            to = at + capacity
        if to <= at:
            return [*cuts, *[at] * len(ends)]
        cuts.append(to)
        at = to
    return cuts


def _smallest(fits, low: int, high: int) -> int:
    return low + bisect_left(range(low, high), True, key=fits)


def find_cuts(groups: DataFrame, shards: int) -> list[int]:
    """The first hash of every shard after the first, for ``groups`` of (hash, size)."""
    ranges = sorted(_ranges(groups, FIRST_BITS))
    if not ranges:
        return []
    largest = groups.agg(F.max("size")).first()[0]
    while True:
        sizes, ends = [r.size for r in ranges], list(accumulate(r.size for r in ranges))
        many = [r.groups > 1 for r in ranges]
        low = max(largest, -(-ends[-1] // shards))
        low = _smallest(lambda c: len(_cuts(ends, sizes, c, many)) <= shards, low, ends[-1])
        high = _smallest(lambda c: len(_cuts(ends, sizes, c)) <= shards, low, ends[-1])
        if low == high:
            return _even_cuts(ranges, ends, high, shards)
        split = set()
        for capacity in {low + (high - low) * k // TRIED for k in range(TRIED + 1)}:
            inside = ((bisect_left(ends, cut), cut) for cut in _cuts(ends, sizes, capacity, many)[:shards])
            split |= {k for k, cut in inside if many[k] and cut < ends[k]}
        finer = []
        for bits in {ranges[k].bits for k in split}:
            finer += _ranges(groups, min(64, bits + NEXT_BITS), [ranges[k] for k in split if ranges[k].bits == bits])
        ranges = sorted([r for k, r in enumerate(ranges) if k not in split] + finer)


def _even_cuts(ranges: list[Range], ends: list[int], capacity: int, shards: int) -> list[int]:
    """Of all cuts that keep to ``capacity``, those nearest to equal shares of what is left."""
    starts = [0, *ends[:-1]]
    latest = [ends[-1]]  # from the end: where the last k shards may begin at the earliest
    for _ in range(shards - 1):
        latest.append(starts[min(bisect_left(starts, latest[-1] - capacity), len(starts) - 1)] if latest[-1] > capacity else 0)
    cuts, at = [], 0
    for left in range(shards, 1, -1):
        lowest, highest = bisect_left(starts, max(latest[left - 1], at)), bisect_right(ends, at + capacity)
        k = min(max(bisect_left(starts, at + (ends[-1] - at) / left), lowest), highest)
        if k > lowest and 2 * (at + (ends[-1] - at) / left) < starts[k - 1] + (starts[k] if k < len(starts) else ends[-1]):
            k -= 1
        if k >= len(ranges):
            break
        cuts.append(ranges[k].first)
        at = starts[k]
    return cuts


def _shard_of(value: Column, cuts: list[int]) -> Column:
    return sum((F.when(value >= F.lit(cut), 1).otherwise(0) for cut in cuts), F.lit(0)).cast("int")


def shard_documents(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, size, text_crc32, shard, slot) for each row of ``docs``.

    ``size`` is the text's UTF-8 bytes and ``ROW_BYTES``.  Rows with equal texts
    share a shard; the largest shard is as small as contiguous cuts allow, and the
    rest are near equal shares.  ``slot`` numbers a shard's rows from 0.  A null
    text counts as an empty one.  A table with fewer groups than shards leaves
    some shards empty.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = stored(docs.select(id_col, (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                              F.xxhash64(text).alias("hash"), F.spark_partition_id().alias("chunk"), F.monotonically_increasing_id().alias("row")), "sized_rows")
    groups = stored(rows.groupBy("hash").agg(F.sum("size").alias("size")), "text_groups")
    placed = rows.withColumn("shard", _shard_of(F.col("hash"), find_cuts(groups, shards)))
    # rows are numbered within the tasks that read them, and tasks follow each other
    counts = placed.groupBy("shard", "chunk").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    ranked = placed.withColumn("rank", F.row_number().over(Window.partitionBy("shard", "chunk").orderBy("row")))
    return ranked.join(offsets, ["shard", "chunk"]).select(id_col, "size", "text_crc32", "shard", (F.col("before") + F.col("rank") - 1).alias("slot"))
