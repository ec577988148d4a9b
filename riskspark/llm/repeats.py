"""Removes passages that earlier documents already have, found in suffix arrays.

Sorting every suffix of a corpus moves each byte many times.  Here each string of
``length`` bytes names one of the short grams in it, by the smallest hash, and
equal strings name the same one; only suffixes at named grams are compared.

1. Blocks of documents tell which grams they name, and learn which of these other
   documents name too.
2. Suffixes at these grams meet in buckets.  Each bucket sorts its own, scans the
   lengths of common prefixes with a stack, and so gets the tree of intervals of
   suffixes that begin alike.  How far the occurrences of an interval also agree
   to the left of the gram tells which strings an earlier document has.
3. Blocks cut these strings out.

Equal surroundings of a gram within a block go to a bucket once, so passages that
fill a corpus do not pile up in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskspark.llm.arrow_columns import text_blocks, whole_rows
from riskspark.llm.word_arrays import SpanHasher, mixed

LENGTH = 50
#: Bytes of text in a block of documents.
BLOCK_BYTES = 8 << 20
LAST_ID = (1 << 63) - 1


def gram_size(length: int) -> int:
    return length * 2 // 5


def named_grams(hasher: SpanHasher, data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """All strings of ``length`` bytes, gathered by the gram they name.

    Returns the position of each gram, the first and last start of the strings that
    name it, the hash of the gram, the hash of all these strings together with
    their places around the gram, and their row.
    """
    gram = gram_size(length)
    width = length - gram + 1  # grams in a string
    starts = np.arange(max(len(data) - length + 1, 0))
    prefix = hasher.prefix(data)
    grams = hasher.windows(prefix, gram)
    least, step = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64), 1
    while 2 * step <= width:
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        step *= 2
    rest = width - step
    least = np.minimum(least[: len(starts)], least[rest : rest + len(starts)]).astype(np.uint32).astype(np.int64)
    inside = np.zeros(len(starts) + 1, np.int32)
    sizes = np.diff(bounds)
    long = sizes >= length
    np.add.at(inside, bounds[:-1][long], 1)
    np.add.at(inside, bounds[1:][long] - length + 1, -1)
    starts = np.flatnonzero(np.cumsum(inside[:-1]))
    least = least[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (least[1:] != least[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = starts[new]
    last = starts[np.append(np.flatnonzero(new)[1:], len(starts)) - 1] if len(starts) else first
    at = least[new]
    whole = hasher.hashes(prefix, first, last + length) + (at - first).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return at, first, last, mixed(grams[at]), whole, np.searchsorted(bounds, first, "right") - 1


def interval_tree(common: list[int], least: int) -> Iterator[tuple[int, int, int, int]]:
    """Intervals of a suffix array whose suffixes share more than those around them.

    ``common[i]`` is the length of the prefix that suffixes i - 1 and i share.
    Yields (first, end, length shared, length shared by the interval around it), for
    lengths of ``least`` and more, inner intervals first.
    """
    stack = [(0, 0)]  # shared length, first suffix
    for i in range(1, len(common) + 1):
        now, first = common[i] if i < len(common) else 0, i - 1
        now = now if now >= least else 0
        while stack[-1][0] > now:
            shared, first = stack.pop()
            yield first, i, shared, max(stack[-1][0], now)
        if now > stack[-1][0]:
            stack.append((now, first))


def _shared_prefix(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    x = int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])
    return n - (x.bit_length() + 7) // 8


def earlier_neighbours(ids: list[int]) -> tuple[list[int], list[int]]:
    """For each place in a list, the nearest places before and after it with a smaller
    id (-1 and the length of the list where there is none).

    The places form a chain from which those with the largest id are taken out first,
    so that each is left between its neighbours with smaller ids."""
    n = len(ids)
    if n == 2:  # most lists are pairs
        return [-1, 0 if ids[0] < ids[1] else -1], [1 if ids[1] < ids[0] else 2, 2]
    before, after = [*range(-1, n)], [*range(1, n + 1), n]  # the last entries take what is written beyond the ends
    order, at = sorted(range(n), key=ids.__getitem__, reverse=True), 0
    while at < n:
        own = ids[order[at]]
        end = at
        while end < n and ids[order[end]] == own:
            k = order[end]
            after[before[k]], before[after[k]] = after[k], before[k]
            end += 1
        for k in reversed(order[at:end]):  # a neighbour with the same id was taken out later and knows its own
            if before[k] >= 0 and ids[before[k]] == own:
                before[k] = before[before[k]]
            if after[k] < n and ids[after[k]] == own:
                after[k] = after[after[k]]
        at = end
    return before[:n], after[:n]


def earlier_strings(rights: list[bytes], lefts: list[bytes], ids: list[int], length: int) -> list[int]:
    """For suffixes at one gram or several: which of the strings around it occur
    in a row with a smaller id.  ``rights`` begin with the gram; ``lefts`` are the
    bytes before it, backwards.  Bit j of an answer stands for the string that
    begins j bytes before the gram."""
    order = sorted(range(len(rights)), key=rights.__getitem__)
    rights = [rights[i] for i in order]
    common = [0, *map(_shared_prefix, rights, rights[1:])]
    answers = [0] * len(order)
    for first, end, shared, around in interval_tree(common, gram_size(length)):
        # strings that need more to the right than the surrounding interval shares, and no more than this one does
        low, high = max(0, length - shared), length - around if around else length
        own = sorted(order[first:end], key=lefts.__getitem__)
        # the longest agreement to the left is with a neighbour in order
        for i, *near in zip(own, *earlier_neighbours([ids[i] for i in own]), strict=True):
            far = max((_shared_prefix(lefts[i], lefts[own[k]]) for k in near if 0 <= k < len(own)), default=-1)
            if low <= far and min(far + 1, high) > low:
                answers[i] |= (1 << min(far + 1, high)) - (1 << low)
    return answers


def _keys(grams: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each gram and, below it, 31 bits by which the bucket tells its grams apart."""
    return ((grams >> np.uint64(32)) % np.uint64(buckets)) << np.uint64(32) | (grams & np.uint64(0xFFFFFFFE))


def _by_bucket(keys: np.ndarray) -> Iterator[tuple[int, slice]]:
    """The part of sorted ``keys`` that belongs to each bucket."""
    there, first = np.unique(keys >> np.uint64(32), return_index=True)
    yield from zip(there.tolist(), map(slice, first, [*first[1:], len(keys)]), strict=True)


def _numbers(column: pa.Array, kind: type = np.uint64) -> list[np.ndarray]:
    return [np.frombuffer(x, kind) for x in column.to_pylist()]


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH, block_bytes: int = BLOCK_BYTES, whole_characters: bool = False) -> DataFrame:
    """``docs`` with ``removed`` (maximal runs of removed bytes as [start, end)) and
    ``kept`` (the remaining UTF-8 bytes).

    A byte is removed when a string of ``length`` bytes around it also begins in a
    row with a smaller integer id; strings are judged on the texts as they came.
    Rows with equal ids do not remove each other's text, and null ids count as the
    largest.  Null and shorter texts stay whole.  ``length`` is at most 64.  With
    ``whole_characters``, what is left of a character cut in part goes too, so that
    ``kept`` can be read as text.
    """
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    buckets = -(-blocks // 2)
    held = [f for f in docs.schema if f.name.lower() not in ("removed", "kept")]
    dealt = docs.select(*[f"`{f.name}`" for f in held], F.pmod(F.xxhash64(id_col, text_col), F.lit(blocks)).cast("int").alias("_block"))

    def grams_of(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, tuple[np.ndarray, ...]]]:
        """The bytes, the ids of the rows and the named grams of each part of a block."""
        hasher, ids, at = SpanHasher(), pc.fill_null(table.column(id_col).cast(pa.int64()), LAST_ID).to_numpy(), 0
        for texts in table.column(text_col).chunks:
            for data, bounds in text_blocks(pc.fill_null(texts.cast(pa.string()), "")):
                yield data, ids[at : at + len(bounds) - 1], bounds, named_grams(hasher, data, bounds, length)
                at += len(bounds) - 1

    def name_grams(table: pa.Table) -> pa.Table:
        parts = [(found[3], ids[found[5]]) for _, ids, _, found in grams_of(table)]
        grams, ids = (np.concatenate(x) for x in zip(*parts, strict=True))
        grams = _keys(grams, buckets)
        order = np.lexsort((ids, grams))
        grams, ids = grams[order], ids[order]
        grams, first = np.unique(grams, return_index=True)
        last = np.append(first[1:], len(ids)) - 1 if len(ids) else first
        # the lowest bit tells that two documents of the block have the gram
        grams |= (ids[first] != ids[last]).astype(np.uint64)
        rows = [(bucket, table.column("_block")[0].as_py(), grams[own].astype(np.uint32).tobytes()) for bucket, own in _by_bucket(grams)]
        return _table(rows, asked)

    def shared_grams(table: pa.Table) -> pa.Table:
        parts = _numbers(table.column("grams"), np.uint32)
        every = np.sort(np.concatenate(parts))
        plain = every & ~np.uint32(1)
        common = np.unique(np.concatenate([plain[1:][plain[1:] == plain[:-1]], plain[every != plain]]))
        found = [own[_among(own & ~np.uint32(1), common)] & ~np.uint32(1) for own in parts]
        rows = zip(table.column("bucket").to_pylist(), table.column("block").to_pylist(), [own.tobytes() for own in found], strict=True)
        return _table([row for row in rows if row[2]], asked)

    def surroundings(table: pa.Table, shared: pa.Table) -> pa.Table:
        if not len(table) or not len(shared):
            return _table([], met)
        common = np.sort(np.concatenate([own | np.uint64(bucket << 32) for bucket, own in zip(shared.column("bucket").to_pylist(), _numbers(shared.column("grams"), np.uint32), strict=True)]))
        parts = []
        for data, ids, _, (at, first, last, grams, whole, row) in grams_of(table):
            grams = _keys(grams, buckets)
            own = np.flatnonzero(_among(grams, common))
            raw = data.tobytes()
            parts.append((grams[own], whole[own], ids[row[own]], (at - first)[own], np.array([raw[a:b] for a, b in zip(first[own].tolist(), (last[own] + length).tolist(), strict=True)] + [None], object)[:-1]))
        grams, whole, ids, before, strings = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.lexsort((ids, whole))
        once = order[np.unique(whole[order], return_index=True)[1]]  # the smallest id of equal surroundings asks for all
        once = once[np.argsort(grams[once], kind="stable")]
        rows = []
        for bucket, own in _by_bucket(grams[once]):
            own = once[own]
            sizes = np.array([len(x) for x in strings[own]], np.uint8)
            packed = pa.compress(b"".join(strings[own]), codec="zstd", asbytes=True)
            rows.append((bucket, table.column("_block")[0].as_py(), whole[own].tobytes(), ids[own].tobytes(), before[own].astype(np.uint8).tobytes(), sizes.tobytes(), packed))
        return _table(rows, met)

    def compare(table: pa.Table) -> pa.Table:
        ids = np.concatenate(_numbers(table.column("ids"), np.int64)).tolist()
        before = np.concatenate(_numbers(table.column("before"), np.uint8)).tolist()
        strings = []
        for sizes, packed in zip(_numbers(table.column("sizes"), np.uint8), table.column("strings").to_pylist(), strict=True):
            ends = np.cumsum(sizes, dtype=np.int64)
            raw = pa.decompress(packed, int(ends[-1]), codec="zstd", asbytes=True)
            strings += [raw[a:b] for a, b in zip((ends - sizes).tolist(), ends.tolist(), strict=True)]
        answers = np.array(earlier_strings([s[b:] for s, b in zip(strings, before, strict=True)], [s[:b][::-1] for s, b in zip(strings, before, strict=True)], ids, length), np.uint64)
        rows, at = [], 0
        for block, whole in zip(table.column("block").to_pylist(), _numbers(table.column("whole")), strict=True):
            own = answers[at : at + len(whole)]
            at += len(whole)
            if own.any():
                rows.append((block, whole[own > 0].tobytes(), own[own > 0].tobytes()))
        return _table(rows, told)

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table):
            return out_type.empty_table()
        whole = np.concatenate([*_numbers(answers.column("whole")), np.zeros(0, np.uint64)])
        earlier = np.concatenate([*_numbers(answers.column("earlier")), np.zeros(0, np.uint64)])
        order = np.argsort(whole)
        whole, earlier = whole[order], earlier[order]
        parts = list(grams_of(table))
        keys, owners = np.concatenate([found[4] for *_, found in parts]), np.concatenate([ids[found[5]] for _, ids, _, found in parts])
        by_id = np.lexsort((owners, keys))
        different, first = np.unique(keys[by_id], return_index=True)
        least = owners[by_id][first]
        spans, kept = [], []
        for data, ids, bounds, (at, start, last, _, key, row) in parts:
            removed = np.zeros(len(data) + 1, np.int32)
            again = ids[row] > least[np.searchsorted(different, key)]
            np.add.at(removed, start[again], 1)
            np.add.at(removed, last[again] + length, -1)
            asked_ = np.flatnonzero(~again & _among(key, whole))
            bits = earlier[np.searchsorted(whole, key[asked_])]
            for j in range(length - gram_size(length) + 1) if len(asked_) else ():
                found = asked_[(bits >> np.uint64(j)) & np.uint64(1) == 1]
                np.add.at(removed, at[found] - j, 1)
                np.add.at(removed, at[found] - j + length, -1)
            gone = np.cumsum(removed[:-1]) > 0
            if whole_characters and len(data):
                character = np.cumsum((data & 0xC0) != 0x80) - 1
                gone = (np.bincount(character, gone) > 0)[character]
            edge = np.zeros(len(data) + 1, bool)
            edge[bounds] = True
            starts = np.flatnonzero(gone & (edge[:-1] | ~np.append(False, gone[:-1])[: len(gone)]))
            ends = np.flatnonzero(gone & (edge[1:] | ~np.append(gone[1:], False)[: len(gone)])) + 1
            of = np.searchsorted(starts, bounds)
            rest = data[~gone].tobytes()
            left = np.concatenate([[0], np.cumsum(~gone)])[bounds].tolist()
            for k, (a, b) in enumerate(zip(of[:-1], of[1:], strict=True)):
                spans.append([{"start": x, "end": y} for x, y in zip((starts[a:b] - bounds[k]).tolist(), (ends[a:b] - bounds[k]).tolist(), strict=True)])
                kept.append(rest[left[k] : left[k + 1]])
        columns = [table.column(f.name) for f in held] + [pa.array(spans, out_type.field("removed").type), pa.array(kept, pa.binary())]
        return pa.table(columns, names=[f.name for f in held] + ["removed", "kept"])

    asked, met, told = "bucket int, block int, grams binary", "bucket int, block int, whole binary, ids binary, before binary, sizes binary, strings binary", "block int, whole binary, earlier binary"
    schema = StructType([*held, *StructType.fromDDL("removed array<struct<start: long, end: long>>, kept binary")])
    out_type = _arrow_schema(schema)
    by_block = dealt.groupBy("_block")
    shared = by_block.applyInArrow(name_grams, asked).groupBy("bucket").applyInArrow(shared_grams, asked)
    strings = by_block.cogroup(shared.groupBy("block")).applyInArrow(surroundings, met)
    answers = strings.groupBy("bucket").applyInArrow(compare, told)
    return by_block.cogroup(answers.groupBy("block")).applyInArrow(cut, schema)


def _among(values: np.ndarray, sorted_: np.ndarray) -> np.ndarray:
    if not len(sorted_):
        return np.zeros(len(values), bool)
    return sorted_[np.minimum(np.searchsorted(sorted_, values), len(sorted_) - 1)] == values


def _arrow_schema(schema: StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)


def _table(rows: list[tuple], columns: str) -> pa.Table:
    """``rows`` with the names and types of a list like ``"a int, b binary"``."""
    kinds = {"int": pa.int32(), "binary": pa.binary()}
    fields = [c.split() for c in columns.split(", ")]
    values = zip(*rows, strict=True) if rows else [()] * len(fields)
    return pa.table({name: pa.array(x, kinds[kind]) for (name, kind), x in zip(fields, values, strict=True)})


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the repeated passages of ``remove_repeats`` cut out of
    ``text_col``.  All rows stay, if need be with an empty text; null texts stay null."""
    left = remove_repeats(whole_rows(docs, id=id_col, text=text_col), "id", "text", whole_characters=True)
    text = F.when(F.size("removed") == 0, F.col("text")).otherwise(F.col("kept").cast("string"))
    return left.select(*[text.alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns])
