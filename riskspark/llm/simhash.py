"""Near-duplicate texts by SimHash fingerprints.

A fingerprint takes 64 majority votes over the hashes of a text's word shingles.
Texts link when their fingerprints differ in few bits.  Cut into two blocks more
than that, two such fingerprints agree on at least two whole blocks; each pair
of blocks is therefore a key by which Spark deals fingerprints out, and any
linked pair meets under one of them.  Within a key the fingerprints are indexed
in Gray order, where neighbours share most bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from riskspark.llm.arrow_columns import add_text_columns, whole_rows
from riskspark.llm.components import connected_components
from riskspark.llm.stored import stored

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: Fingerprints or nodes under one node of the index.
FANOUT = 16


def simhash(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of UTF-8 text: bit b is 1 if it is 1 in over half the
    XXH64 hashes of the shingles, A-Z in lower case, repeats included.  A shorter
    text is one shingle; without words the fingerprint is 0."""
    parts = text.lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    sizes = np.fromiter(map(len, parts), np.int64, len(parts)) + 1
    ends = np.cumsum(sizes)
    n = max(1, len(parts) - words + 1)
    starts, ends = (ends - sizes)[:n].tolist(), (ends[min(words, len(parts)) - 1 :] - 1).tolist()
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends, strict=True)], np.uint64)
    votes = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        votes += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view(np.uint64)[0])


def fingerprint_texts(docs: DataFrame, text_col: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with ``fingerprint``, the SimHash as a signed 64-bit integer."""
    def start():
        def compute(texts: pa.Array) -> list[pa.Array]:
            prints = (simhash(text, words) for text in texts.cast(pa.binary()).to_pylist())
            return [pa.array(np.fromiter(prints, np.uint64, len(texts)).view(np.int64))]

        return compute

    return add_text_columns(docs, text_col, "fingerprint long", start)


def gray_rank(x: np.ndarray) -> np.ndarray:
    """Position of each value in Gray order."""
    for shift in (1, 2, 4, 8, 16, 32):
        x = x ^ (x >> np.uint64(shift))
    return x


class GrayIndex:
    """Fingerprints in Gray order under nodes that hold what they share.

    A node has a mask of the bits on which everything below it agrees, less those
    that a node above it holds already, and their values.  Differences add up on
    the way down, and a node beyond the distance takes all below it along.
    """

    def __init__(self, prints: np.ndarray):
        self.prints = prints[np.argsort(gray_rank(prints), kind="stable")]
        all_ones, all_zeros = self.prints, ~self.prints
        levels = []
        while len(all_ones) > 1 or not levels:
            levels.append((all_ones | all_zeros, all_ones))
            at = np.arange(0, len(all_ones), FANOUT)
            all_ones, all_zeros = np.bitwise_and.reduceat(all_ones, at), np.bitwise_and.reduceat(all_zeros, at)
        levels.append((all_ones | all_zeros, all_ones))
        self.levels = []  # from the top: (own mask, values) of each node
        for depth, (mask, ones) in enumerate(reversed(levels)):
            above = 0 if not depth else levels[::-1][depth - 1][0][np.arange(len(mask)) // FANOUT]
            self.levels.append((mask & ~np.uint64(0) & ~np.asarray(above, np.uint64), ones))

    def links(self, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions in ``prints`` of all pairs within ``max_bits``, in blocks of queries."""
        for first in range(0, len(self.prints), 1024):
            query = np.arange(first, min(first + 1024, len(self.prints)))
            node, bits = np.zeros(len(query), np.int64), np.zeros(len(query), np.int64)
            for depth, (mask, ones) in enumerate(self.levels):
                if depth:
                    node = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                    query, bits = np.repeat(query, FANOUT), np.repeat(bits, FANOUT)
                    there = node < len(mask)
                    node, query, bits = node[there], query[there], bits[there]
                bits = bits + np.bitwise_count((self.prints[query] ^ ones[node]) & mask[node])
                near = bits <= max_bits
                node, query, bits = node[near], query[near], bits[near]
            later = node > query
            yield query[later], node[later]


def _block_masks(blocks: int) -> list[int]:
    bounds = [64 * k // blocks for k in range(blocks + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(bounds, bounds[1:])]


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges (a, b) that connect all of the distinct ``fingerprint`` values of
    ``prints`` within ``max_bits``: a spanning forest under every key, so a dense
    group costs a row for each member and not for each pair."""
    masks = _block_masks(max_bits + 2)
    keys = [a | b for a, b in combinations(masks, 2)]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    dealt = prints.select("fingerprint", F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(signed(k)).cast("long")) for k in keys])).alias("kind", "bits"))
    # most keys hold one fingerprint; the sort lets a task read key after key
    met = dealt.repartition("kind", "bits").sortWithinPartitions("kind", "bits")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            now = np.stack([batch.column(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in (1, 2, 0)])
            now = now if held is None else np.concatenate([held, now], axis=1)
            new_key = np.flatnonzero((now[:2, 1:] != now[:2, :-1]).any(axis=0)) + 1
            last = int(new_key[-1]) if len(new_key) else 0
            yield from _forest(now[2, :last].view(np.uint64), np.concatenate([[0], new_key]) if last else new_key, max_bits)
            held = now[:, last:]
        if held is not None and held.shape[1]:
            yield from _forest(np.ascontiguousarray(held[2]).view(np.uint64), np.array([0, held.shape[1]]), max_bits)

    return met.mapInArrow(run, "a long, b long").distinct()


def _forest(prints: np.ndarray, bounds: np.ndarray, max_bits: int) -> Iterator[pa.RecordBatch]:
    a, b = [], []
    sizes = np.diff(bounds)
    pairs = bounds[:-1][sizes == 2]
    near = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= max_bits]
    a.append(prints[near])
    b.append(prints[near + 1])
    for start, size in zip(bounds[:-1][sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True):
        index = GrayIndex(prints[start : start + size])
        root = np.arange(size)
        for x, y in index.links(max_bits):
            while len(apart := np.flatnonzero(root[x] != root[y])):
                x, y = x[apart], y[apart]
                np.minimum.at(root, np.maximum(root[x], root[y]), np.minimum(root[x], root[y]))
                while (root[root] != root).any():
                    root = root[root]
        child = np.flatnonzero(root != np.arange(size))
        a.append(index.prints[child])
        b.append(index.prints[root[child]])
    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (a, b)], names=["a", "b"])


def _groups(prints: DataFrame, first: Column, max_bits: int) -> DataFrame:
    """(fingerprint, root, first): the group of each fingerprint, and the least
    value of ``first`` in the group.  Equal fingerprints are one from the start."""
    classes = prints.groupBy("fingerprint").agg(F.min(first).alias("first"))
    roots = connected_components(link_fingerprints(classes, max_bits), "a", "b").withColumnRenamed("node", "fingerprint")
    placed = classes.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    return placed.select("fingerprint", "root").join(placed.groupBy("root").agg(F.min("first").alias("first")), "root")


def group_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(``id_col``, fingerprint, component_id) for each row of ``docs``.

    ``component_id`` is the smallest id reachable over links, a row's own
    included; it is null only where all ids are.  Texts without words share the
    fingerprint 0, which links like any other.  Equal texts are one fingerprint
    in the search, however many there are.  Repeated rows return as often as they
    come; an empty table gives none.
    """
    prints = stored(fingerprint_texts(docs.select(id_col, text_col), text_col, words).select(id_col, "fingerprint"), "fingerprints")
    groups = _groups(prints, F.col(id_col), max_bits).select("fingerprint", F.col("first").alias("component_id"))
    return prints.join(groups, "fingerprint").select(id_col, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates: that with the smallest
    id, and one of them if several rows have it.  Null ids count as the largest."""
    prints = fingerprint_texts(whole_rows(docs, id=id_col, text=text_col), "text", words).drop("text")
    rows = stored(prints.withColumn("place", F.monotonically_increasing_id()), "fingerprinted")
    first = F.struct(F.col("id").isNull().alias("unnamed"), "id", "place")
    chosen = _groups(rows.select("id", "fingerprint", "place"), first, max_bits).select("first.place").distinct()
    return rows.join(chosen, "place", "left_semi").select("row.*")
