"""Packs tokenised documents into as few fixed-length training sequences as it can.

Only the number of pieces of each length matters for where pieces go.  Spark
counts them, the plan is made on these counts (at most one for each length), and
every piece then finds its place from its length and its rank among equals.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskspark.llm.stored import stored
from riskspark.llm.tokens import CorpusTokenizer

CAPACITY = 1024
END_ID = 2


def cut_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY, end_id: int = END_ID,
                  with_ids: bool = True) -> DataFrame:
    """The pieces of each document's token ids and a final ``end_id``.

    A document longer than ``capacity`` is cut into pieces of that length, the
    first of which may be shorter.  Columns: ``id_col``, piece, start, length,
    ids (unless ``with_ids`` is false) and ids_crc32, the checksum of the ids as
    little-endian unsigned 32-bit integers; ``chunk`` and ``chunk_rank`` number
    pieces of equal length within a task.  A null or empty text is one piece of
    ``end_id`` alone; repeated rows are packed as often as they come.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    schema = StructType.fromDDL(f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long, chunk int, chunk_rank long" + ", ids array<int>" * with_ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, chunk, seen = CorpusTokenizer(tokenizer).encode, TaskContext.get().partitionId(), Counter()
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part, rows, taken = batch.slice(at, 256), [], []
                for k, text in enumerate(part.column(1).to_pylist()):
                    ids = encode(text or "") + end
                    n = len(ids) // 4
                    bounds = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                    for piece, (a, b) in enumerate(zip(bounds, bounds[1:])):
                        own = ids[4 * a : 4 * b]
                        rows.append((piece, a, b - a, zlib.crc32(own), chunk, seen[b - a]))
                        seen[b - a] += 1
                        taken.append((k, own))
                arrays = [part.column(0).take(pa.array([k for k, _ in taken]))]
                arrays += [pa.array(x, t) for x, t in zip(zip(*rows), [pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64()])]
                if with_ids:
                    ends = np.cumsum([0] + [len(own) // 4 for _, own in taken]).astype(np.int32)
                    arrays.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(own for _, own in taken), np.int32))))
                yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(run, schema)


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """Sequences for ``counts`` pieces of each length, as (lengths, how many).

    Pieces above a third of the capacity fit at most twice in a sequence: from
    the longest on, each is matched with the longest other that fits.  Smaller
    ones, again from the longest on, go where they leave the smallest gap.
    """
    left = Counter({n: k for n, k in counts.items() if k > 0})
    open_: dict[int, Counter] = defaultdict(Counter)  # gap: sequences with it
    for long in sorted((n for n in left if 3 * n > capacity), reverse=True):
        while left[long]:
            other = next((n for n in range(min(long, capacity - long), capacity // 3, -1) if left[n] > (n == long)), 0)
            k = min(left[long], left[other]) if other != long else left[long] // 2
            lengths = (long, other) if other else (long,)
            k = k if other else left[long]
            open_[capacity - sum(lengths)][lengths] += k
            for n in lengths:
                left[n] -= k
    for short in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[short]:
            gap = next((g for g in range(short, capacity) if open_.get(g)), capacity)
            lengths, k = next(iter(open_[gap].items())) if gap < capacity else ((), left[short])
            each = min(gap // short, left[short])
            k = min(k, left[short] // each)
            if gap < capacity:
                open_[gap][lengths] -= k
                open_[gap] += Counter()  # drops what is used up
            open_[gap - each * short][lengths + (short,) * each] += k
            left[short] -= each * k
    return sorted(((lengths, k) for same in open_.values() for lengths, k in same.items() if k), reverse=True)


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` instead of ``chunk`` and
    ``chunk_rank``.  The pieces of a sequence lie side by side from 0."""
    own = pieces.groupBy("length", "chunk").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = own.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).select("length", "chunk", "before")
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    slots, used, sequence = [], Counter(), 0
    for lengths, k in plan_sequences(counts, capacity):
        at = 0
        for n in lengths:
            slots.append((n, used[n], sequence, at))
            used[n] += k
            at += n
        sequence += k
    table = np.array(sorted(slots), np.int64).reshape(-1, 4)
    width = np.int64(1) << 40
    firsts = table[:, 0] * width + table[:, 1]
    kept = [f for f in pieces.schema if f.name not in ("chunk", "chunk_rank")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(batch.num_columns - k).to_numpy() for k in (2, 1))
            slot = table[np.searchsorted(firsts, length * width + rank, "right") - 1]
            arrays = [*batch.columns[:-2], pa.array(slot[:, 2] + rank - slot[:, 1]), pa.array(slot[:, 3])]
            yield pa.RecordBatch.from_arrays(arrays, names=[f.name for f in kept] + ["sequence_id", "offset"])

    ranked = pieces.join(offsets, ["length", "chunk"]).select(*[f"`{f.name}`" for f in kept], F.col("length").alias("_length"), (F.col("before") + F.col("chunk_rank")).alias("_rank"))
    return ranked.mapInArrow(run, StructType([*kept, *StructType.fromDDL("sequence_id long, offset long")]))


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY, end_id: int = END_ID, with_ids: bool = True) -> DataFrame:
    """Every piece of ``cut_documents`` with its place in a sequence; no rows for an empty table."""
    return place_pieces(stored(cut_documents(docs, tokenizer, id_col, text_col, capacity, end_id, with_ids), "token_pieces"), capacity)
