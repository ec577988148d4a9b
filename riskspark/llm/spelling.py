"""Groups spelling variants: words that one letter more, less or other tells apart.

Two words are near if leaving out or putting in one position makes them equal on
both sides of it.  The letters before a position lead to a node of the words'
trie, those after it to a node of the trie of the reversed words.  A dictionary
of node pairs therefore lists, for every position, the word with its letter
skipped there and with one put in, and near words meet in it: exactly, and
without comparing any others.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.llm.stored import stored
from riskspark.llm.word_arrays import mixed

#: Runs of A-Z, a-z and U+00C0 to U+00FF in UTF-8.
LETTERS = re.compile(rb"(?:[A-Za-z]+|\xc3[\x80-\xbf])+")
MIN_LETTERS, MIN_COUNT = 6, 5
#: A near word is the right form if it is so many times as frequent.
FORM_RATIO = 5
#: Distinct words that a task counts before it passes them on.
COUNTED = 300_000


def count_words(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n): the runs of Latin letters in all texts, A-Z in lower case, that have
    ``min_letters`` and occur ``min_count`` times.  Null texts have none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            words = [(word.decode(), n) for word, n in found.items() if len(word) >= min_letters]
            words = [x for x in words if len(x[0]) >= min_letters]
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in words], pa.string()), pa.array([n for _, n in words], pa.int64())], names=["word", "n"])

        found: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(LETTERS.findall(text.as_buffer().to_pybytes().lower()))
                if len(found) > COUNTED:
                    yield counted()
                    found.clear()
        yield counted()

    texts = docs.select(F.col(f"`{text_col}`").cast("string").alias("text")).where("text IS NOT NULL")
    return texts.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def trie_nodes(letters: np.ndarray) -> np.ndarray:
    """Numbers of the trie nodes on the way down a word, the root's first.  A node's
    number comes from the letters above it, so every task gives it the same one."""
    steps = mixed((letters.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
    power = np.full(len(letters), 0xD6E8FEB86659FD93, np.uint64)
    return mixed(np.concatenate([np.zeros(1, np.uint64), np.cumsum(steps * np.cumprod(power, dtype=np.uint64), dtype=np.uint64)])
                 + np.arange(len(letters) + 1, dtype=np.uint64)).view(np.int64)


def node_pairs(words: DataFrame) -> DataFrame:
    """The dictionary: (before, after, id, skipped, first) for every position of each
    ``word``.  With ``skipped`` the nodes lie on both sides of a letter, else of a
    gap.  ``first`` marks letters that differ from the one before: skipping any
    letter of a run gives the same word, so one of them will do."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts: list[list[np.ndarray]] = [[] for _ in range(5)]
            for key, word in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                letters = np.frombuffer(word.encode("utf-32-le"), np.uint32)
                before, after, n = trie_nodes(letters), trie_nodes(letters[::-1])[::-1], len(letters)
                new = np.ones(n, bool)
                new[1:] = letters[1:] != letters[:-1]
                for part, x in zip(parts, ((before[:-1], before), (after[1:], after), (np.full(2 * n + 1, key),), (np.arange(2 * n + 1) < n,), (new, np.ones(n + 1, bool)))):
                    part += x
                if len(parts[0]) >= 8192 or n > 8192:
                    yield _batch(parts)
                    parts = [[] for _ in range(5)]
            if parts[0]:
                yield _batch(parts)

    return words.select("id", "word").mapInArrow(run, "before long, after long, id long, skipped boolean, first boolean")


def _batch(parts: list[list[np.ndarray]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in parts], names=["before", "after", "id", "skipped", "first"])


def near_words(words: DataFrame) -> DataFrame:
    """(id, word, n, near_id, near_word, near_n) for every two rows of ``words`` (id,
    word, n) that differ by exactly one letter replaced, left out or put in.  Words
    must be distinct.  A pair of nodes holds at most one word for each letter there is."""
    pairs = stored(node_pairs(words), "node_pairs")
    skips = pairs.where("skipped").select("before", "after", "id", "first")
    ways = pairs.select("before", "after", F.col("id").alias("near_id"), "skipped")
    met = skips.join(ways, ["before", "after"]).where("id != near_id AND (skipped OR first)")
    # two skips meet once from either side; a skip and a gap need their way back
    ids = met.select(F.explode(F.when(F.col("skipped"), F.array(F.struct("id", "near_id"))).otherwise(
        F.array(F.struct("id", "near_id"), F.struct(F.col("near_id").alias("id"), F.col("id").alias("near_id"))))).alias("x")).select("x.*")
    near = words.select(F.col("id").alias("near_id"), F.col("word").alias("near_word"), F.col("n").alias("near_n"))
    # node numbers are hashes: two that agree by chance do not pass
    return ids.join(near, "near_id").join(words, "id").where(F.levenshtein("word", "near_word", 1) == 1)


def group_variants(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, ratio: int = FORM_RATIO) -> DataFrame:
    """(word, n, n_near, form, form_n, root) for each word of ``count_words``.

    ``n_near`` counts the near words.  ``form`` is the most frequent of them, the
    first in code-point order on a tie, if at least ``ratio`` times as frequent as the
    word.  ``root`` is the last word reached over forms, the word itself without one.
    Repeated texts count each; texts without such words and empty tables give no rows.
    """
    words = stored(count_words(docs, text_col, min_letters, min_count), "words").withColumn("id", F.monotonically_increasing_id())
    words = stored(words, "numbered_words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near_word").alias("word"), F.col("near_id").alias("id"))).alias("best")
    near = stored(near_words(words).groupBy("id").agg(F.count("*").alias("n_near"), F.first("n").alias("n"), best), "near_words")
    forms = near.where(-F.col("best.less") >= ratio * F.col("n")).select("id", F.col("best.word").alias("form"), (-F.col("best.less")).alias("form_n"), F.col("best.id").alias("up"))
    found = words.join(near.select("id", "n_near"), "id", "left").join(forms.drop("up"), "id", "left").join(_roots(forms.select("id", "up"), words), "id", "left")
    return found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form", "form_n", F.coalesce("root", "word").alias("root"))


def _roots(links: DataFrame, words: DataFrame) -> DataFrame:
    """(id, root) for all ``id`` of ``links``.  Each round doubles the steps taken, and
    counts grow at every step, so there are few and no circles."""
    links = stored(links, "forms")
    while True:
        further = links.select(F.col("id").alias("up"), F.col("up").alias("further"))
        moved = stored(links.join(further, "up", "left").select("id", F.coalesce("further", "up").alias("up"), F.col("further").isNotNull().alias("moved")), "forms")
        links = moved.select("id", "up")
        if moved.where("moved").isEmpty():
            return links.join(words.select(F.col("id").alias("up"), F.col("word").alias("root")), "up").select("id", "root")
