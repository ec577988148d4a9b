"""Token counts of whole texts without encoding every word again.

Spaces part a text into pre-tokens that a sentencepiece model encodes one by one.
The frequent ones are found in the whole corpus first.  Their lengths in tokens
travel to every task in a small hash table; a task encodes any other pre-token
when it first meets it and remembers the length for a while.  Texts never
leave their task.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from riskspark.llm.arrow_columns import add_text_columns

#: How sentencepiece writes a space; it stands for one in a text as well.
SPACE = "▁"
#: A pre-token is what follows a space, with further spaces before it; spaces at the end are one.
PRE_TOKEN = re.compile(r" ( *[^ ]+| *\Z)")
#: Pre-tokens in the table that all tasks get, and counters in a task that looks for them.
FREQUENT, COUNTERS = 10_000, 200_000
#: Pre-tokens that a task remembers, and the longest that any table takes, in characters.
REMEMBERED, LONGEST = 200_000, 32


class PreTokenLengths(dict):
    """Tokens of each pre-token: the frequent ones from the start, others once encoded."""

    def __init__(self, model: bytes, frequent: dict[str, int]):
        super().__init__(frequent)
        self[""] = 1  # a single space at the end of a text
        self.recent: dict[str, int] = {}
        self.encode = SentencePieceProcessor(model_proto=model).encode

    def __missing__(self, word: str) -> int:
        n = self.recent.get(word)
        if n is None:
            n = len(self.encode(word))  # adds the space before the word
            if len(word) <= LONGEST:
                if len(self.recent) >= REMEMBERED:
                    self.recent.clear()
                self.recent[word] = n
        return n

    def count(self, text: str) -> int:
        if not text:
            return 0
        if SPACE in text:
            text = text.replace(SPACE, " ")
        alone = text[0] != " " and "  " not in text
        return sum(map(self.__getitem__, text.split(" ") if alone else PRE_TOKEN.findall(" " + text)))


def frequent_pre_tokens(docs: DataFrame, text_col: str = "text", most: int = FREQUENT) -> list[str]:
    """The most frequent space-separated words of all texts.  A task passes on only
    its own most frequent ones, so what moves does not grow with the texts.  The
    words decide how fast texts are counted, not the counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(text.as_py().split(" "))
                if len(found) > COUNTERS:
                    found = Counter(dict(found.most_common(COUNTERS // 2)))
        top = [(word, n) for word, n in found.most_common(most) if 0 < len(word) <= LONGEST]
        yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], names=["word", "n"])

    texts = docs.select(F.col(f"`{text_col}`").cast("string").alias("text")).where("text IS NOT NULL")
    counts = texts.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [r["word"] for r in counts.orderBy(F.desc("n"), "word").limit(most).collect()]


def count_tokens(docs: DataFrame, model_path: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``, the ids that the sentencepiece model at
    ``model_path`` gives for the whole text, without begin and end.

    The model must add a space before the text, leave it otherwise as it is and
    have no piece that goes on beyond a space; others are refused.  Null and empty
    texts have no tokens, repeated rows count each, and an empty table gives no
    rows.  A column of ``docs`` named ``n_tokens`` is replaced.
    """
    with open(model_path, "rb") as f:
        model = f.read()
    _check(SentencePieceProcessor(model_proto=model))
    lengths = PreTokenLengths(model, {})
    frequent = {word: lengths[word] for word in frequent_pre_tokens(docs, text_col) if SPACE not in word}

    def start() -> Callable[[pa.Array], list[pa.Array]]:
        count = PreTokenLengths(model, frequent).count
        return lambda texts: [pa.array([count(text.as_py()) for text in texts], pa.int64())]

    return add_text_columns(docs, text_col, "n_tokens long", start)


def _check(model: SentencePieceProcessor) -> None:
    crossing = next((p for p in map(model.id_to_piece, range(model.vocab_size())) if SPACE in p.lstrip(SPACE)), None)
    if crossing:
        raise ValueError(f"the piece {crossing!r} goes on beyond a space, so words cannot be counted one by one")
    probe = " Ａ  b́\t "  # full-width letter, spaces, separate accent and tab, which normalisation would change
    if model.decode(model.encode(probe)) != probe:
        raise ValueError("the model normalises texts, so words cannot be counted one by one")
