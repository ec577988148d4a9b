"""Finds benchmark passages in training documents with a suffix automaton.

The words of all benchmark items form one generalised suffix automaton.  Each
document's words stream through it, which gives at every word the length of the
longest benchmark passage ending there; passages at least one window long are
hits.  Stretches whose neighbouring words never meet in any item cannot hold a
passage, so numpy skips them before the automaton runs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.llm.arrow_columns import add_text_columns, text_blocks, whole_rows
from riskspark.llm.word_arrays import SpanHasher, word_spans

WINDOW = 13
#: A document is contaminated when at least one in so many of its words is hit.
HIT_SHARE = 20
#: Words are runs of digits, letters and non-ASCII characters.
WORD_BYTE = np.array([c >= 128 or chr(c).isalnum() for c in range(256)])
#: Benchmark bytes in one automaton; a larger benchmark is scanned in blocks.
BLOCK_BYTES = 8 << 20


class PassageAutomaton:
    """Suffix automaton over the words of ``items``, (id, text) pairs.

    A window is ``window`` consecutive words of an item; an item of fewer words,
    but not none, is one window.
    """

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW):
        self.window = window
        hasher, words = SpanHasher(fold_case=True), []
        for _, text in items:
            data = np.frombuffer(text.encode(), np.uint8)
            starts, ends, _ = word_spans(WORD_BYTE[data], np.array([0, len(data)]))
            words.append(hasher.hashes(hasher.prefix(data), starts, ends))
        self.vocabulary = np.unique(np.concatenate([*words, np.zeros(0, np.uint64)]))
        words = [np.searchsorted(self.vocabulary, w) for w in words]
        pairs = [w[:-1] * len(self.vocabulary) + w[1:] for w in words]
        self.pairs = np.unique(np.concatenate([*pairs, np.zeros(0, np.int64)]))
        self.lengths = sorted({min(len(w), window) for w in words} - {0})
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for w in words:
            state = 0
            for word in w.tolist():
                state = self._append(state, word)
        found = defaultdict(set)
        for (item, _), w in zip(items, words, strict=True):
            state = matched = 0
            for word in w.tolist():
                state, matched = self.step(state, matched, word)
                if matched >= (n := min(len(w), window)):
                    found[self._suffix(state, n), n].add(item)
        self.items = {k: sorted(v) for k, v in found.items()}

    def _append(self, last: int, word: int) -> int:
        if word in self.next[last]:
            old = self.next[last][word]
            return old if self.length[old] == self.length[last] + 1 else self._split(last, word, old)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            old = self.next[last][word]
            self.link[new] = old if self.length[old] == self.length[last] + 1 else self._split(last, word, old)
        return new

    def _state(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, last: int, word: int, old: int) -> int:
        """A state for the shorter passages of ``old``, which end in more places."""
        short = self._state(self.length[last] + 1, dict(self.next[old]), self.link[old])
        self.link[old] = short
        while last >= 0 and self.next[last].get(word) == old:
            self.next[last][word] = short
            last = self.link[last]
        return short

    def step(self, state: int, matched: int, word: int) -> tuple[int, int]:
        """State and length of the longest passage that ends with ``word``."""
        while word not in self.next[state]:
            state = self.link[state]
            if state < 0:
                return 0, 0
            matched = self.length[state]
        return self.next[state][word], matched + 1

    def _suffix(self, state: int, n: int) -> int:
        """The state of the last ``n`` words of the passage at ``state``."""
        while self.length[self.link[state]] >= n:
            state = self.link[state]
        return state

    def hits(self, words: np.ndarray, first: np.ndarray) -> tuple[list[tuple[int, int]], list[tuple[int, list[str]]]]:
        """Hit word spans, and the items found by the word they end with.
        ``words`` are word hashes; ``first`` marks the first word of each text."""
        spans, items = [], []
        if not len(self.vocabulary) or not len(words):
            return spans, items
        ids = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        known = self.vocabulary[ids] == words
        joined = np.zeros(len(words), bool)
        near = np.flatnonzero(known[1:] & known[:-1] & ~first[1:]) + 1
        if len(self.pairs):
            keys = ids[near - 1] * len(self.vocabulary) + ids[near]
            joined[near] = self.pairs[np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)] == keys
        starts = np.flatnonzero(known & ~joined)
        ends = np.flatnonzero(known & ~np.append(joined[1:], False)) + 1
        for start, end in np.stack([starts, ends], 1)[ends - starts >= self.lengths[0]].tolist():
            state = matched = 0
            for at, word in enumerate(ids[start:end].tolist(), start + 1):
                state, matched = self.step(state, matched, word)
                for n in self.lengths:
                    if n > matched:
                        break
                    if there := self.items.get((self._suffix(state, n), n)):
                        spans.append((at - n, at))
                        items.append((at - 1, there))
        return spans, items


def find_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id: str = "item_id", item_text: str = "text",
                  window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_spans`` (maximal runs of hit words as
    [start, end) word positions) and ``hit_items`` (distinct ids of items with a
    window in the text, as strings in order).

    Null and empty texts have no words and no hits, an empty benchmark hits
    nothing, and repeated items count once.  The benchmark passes the driver in
    blocks of ``block_bytes``; each block is one more narrow pass over the
    documents, so neither the driver nor a task holds more than the automaton of
    a block.
    """
    blocks = _item_blocks(benchmark, item_id, item_text, block_bytes)
    found = _scan(docs, text_col, PassageAutomaton(next(blocks, []), window))
    for items in blocks:
        renamed = found.withColumnsRenamed({"hit_spans": "_spans", "hit_items": "_items"})
        spans = F.array_sort(F.concat("_spans", "hit_spans"))
        found = _scan(renamed, text_col, PassageAutomaton(items, window)).withColumns({
            "hit_spans": F.when(F.size("_spans") == 0, F.col("hit_spans")).otherwise(_merged(spans)),
            "hit_items": F.array_sort(F.array_union("_items", "hit_items"))}).drop("_spans", "_items")
    return found


def _merged(spans):
    """Sorted spans with those that touch joined."""
    grow = lambda done, x: F.when((F.size(done) > 0) & (F.element_at(done, -1)["end"] >= x["start"]), F.concat(
        F.slice(done, 1, F.size(done) - 1), F.array(F.struct(F.element_at(done, -1)["start"].alias("start"), F.greatest(F.element_at(done, -1)["end"], x["end"]).alias("end"))))
    ).otherwise(F.concat(done, F.array(x)))
    return F.aggregate(spans, F.slice(spans, 1, 0), grow)


def _item_blocks(benchmark: DataFrame, item_id: str, item_text: str, block_bytes: int) -> Iterator[list[tuple[str, str]]]:
    block, size = [], 0
    for item, text in benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")), F.col(item_text).cast("string")).where(F.length(item_text) > 0).toLocalIterator():
        if block and size + len(text) > block_bytes:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += len(text)
    if block:
        yield block


def _scan(docs: DataFrame, text_col: str, automaton: PassageAutomaton) -> DataFrame:
    def start():
        hasher, passages = SpanHasher(fold_case=True), automaton  # Spark broadcasts large functions

        def compute(texts: pa.Array) -> list[pa.Array]:
            counts, spans, items = [], [], []
            for data, bounds in text_blocks(texts):
                starts, ends, row = word_spans(WORD_BYTE[data], bounds)
                n_words = np.bincount(row, minlength=len(bounds) - 1)
                before = np.cumsum(n_words) - n_words
                first = np.zeros(len(row) + 1, bool)
                first[before] = True
                found, where = passages.hits(hasher.hashes(hasher.prefix(data), starts, ends), first[:-1])
                of_row, ids_of_row = defaultdict(list), defaultdict(set)
                for a, b in sorted(found):
                    k = int(row[a])
                    a, b, own = a - int(before[k]), b - int(before[k]), of_row[k]
                    if own and own[-1]["end"] >= a:
                        own[-1]["end"] = max(b, own[-1]["end"])
                    else:
                        own.append({"start": a, "end": b})
                for at, ids in where:
                    ids_of_row[int(row[at])].update(ids)
                counts.append(n_words)
                spans += [of_row.get(k, []) for k in range(len(n_words))]
                items += [sorted(ids_of_row.get(k, ())) for k in range(len(n_words))]
            return [pa.array(np.concatenate([*counts, np.zeros(0, np.int64)]), pa.int64()),
                    pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(items, pa.list_(pa.string()))]

        return compute

    return add_text_columns(docs, text_col, "n_words long, hit_spans array<struct<start: long, end: long>>, hit_items array<string>", start)


def with_contamination(found: DataFrame, share: int = HIT_SHARE) -> DataFrame:
    """The result of ``find_passages`` with ``n_hit`` (hit words) and
    ``contaminated`` (at least one word in ``share`` is hit)."""
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return found.withColumn("n_hit", n_hit).withColumn("contaminated", (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without contaminated ones; the rest is unchanged."""
    return with_contamination(find_passages(whole_rows(docs, text=text_col), benchmark)).where(~F.col("contaminated")).select("row.*")


def cut_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", min_words: int = WINDOW, share: int = HIT_SHARE) -> DataFrame:
    """``docs`` with benchmark passages cut out of ``text_col``.

    A run of hit words goes when it has at least ``min_words`` words or is at least
    one in ``share`` of the document's words.  What lies between the remaining words
    stays as it is.  All rows stay, if need be without a word; null texts stay null.
    """
    found = find_passages(whole_rows(docs, text=text_col).withColumn("text", F.col("text").cast("string")), benchmark)
    long_ = F.filter("hit_spans", lambda x: (x["end"] - x["start"] >= min_words) | (share * (x["end"] - x["start"]) >= F.col("n_words")))
    found = found.select("row", "text", long_.alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_without(text, spans) if spans else text for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["row", "text"])

    left = found.mapInArrow(run, found.select("row", "text").schema)
    return left.select(*[F.col("text").alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns])


def _without(text: str, spans: list[dict[str, int]]) -> str:
    """``text`` without the words in ``spans`` and what lies between them."""
    data = text.encode()
    starts, ends, _ = word_spans(WORD_BYTE[np.frombuffer(data, np.uint8)], np.array([0, len(data)]))
    kept, at = [], 0
    for span in spans:
        kept.append(data[at : starts[span["start"]]])
        at = ends[span["end"] - 1]
    return b"".join([*kept, data[at:]]).decode()
