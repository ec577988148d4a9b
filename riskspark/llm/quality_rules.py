"""Rules that reject texts which mostly repeat themselves.

For several n-gram lengths, the characters inside word n-grams that occur more
than once in a text are measured, and so are the characters of lines that equal
an earlier line.  A text fails when one of these shares is too high, when it has
too few words, or when too many of its words lie in repeated 5-word windows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.llm.arrow_columns import add_text_columns, text_blocks
from riskspark.llm.word_arrays import WHITE_SPACE, SpanHasher, mixed, repeated, word_spans

#: Largest share of a text's word characters inside repeated n-grams, by n.
MAX_GRAM_SHARE = {3: 0.30, 5: 0.25, 8: 0.22, 12: 0.20}
#: Three words in a row recur in any long text, by chance and as set phrases: beyond so many words, the limit for n = 3
#: rises by RISE for each tenfold length.  Manuals of 100,000 words reach 0.54.
RISE_FROM = 500
RISE = 0.15
#: Largest share of word characters in lines that equal an earlier line.
MAX_LINE_SHARE = 0.30
MIN_WORDS = 10
#: Largest percentage of words in repeated windows of WINDOW words.
MAX_REPEAT_PERCENT = 20
WINDOW = 5
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "dup_line_chars long, dup_gram_chars array<long>")


def measure_repetition(docs: DataFrame, text_col: str = "text", lengths: tuple[int, ...] = tuple(MAX_GRAM_SHARE)) -> DataFrame:
    """``docs`` with the columns of ``MEASURES``, from whole texts.

    Words are runs of characters other than ASCII white space.  ``dup_gram_chars``
    has, for each n of ``lengths``, the word characters inside n-grams found at
    least twice in the text.  Null and empty texts have zero everywhere.  Rows
    are measured one by one: repeated rows get equal figures, no row is dropped.
    """
    def start():
        hasher = SpanHasher()

        def compute(texts: pa.Array) -> list[pa.Array]:
            parts = [_measure(hasher, data, bounds, lengths) for data, bounds in text_blocks(texts)]
            figures = np.concatenate(parts) if parts else np.zeros((0, 6 + len(lengths)), np.int64)
            grams = pa.ListArray.from_arrays(pa.array(np.arange(len(figures) + 1, dtype=np.int32) * len(lengths)), pa.array(figures[:, 6:].ravel()))
            return [pa.array(figures[:, k]) for k in range(6)] + [grams]

        return compute

    return add_text_columns(docs, text_col, MEASURES, start)


def _measure(hasher: SpanHasher, data: np.ndarray, bounds: np.ndarray, lengths: tuple[int, ...]) -> np.ndarray:
    """One row of figures for each text of a block."""
    rows = len(bounds) - 1
    starts, ends, row = word_spans(~WHITE_SPACE[data], bounds)
    chars_before = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    chars = chars_before[ends] - chars_before[starts]
    count = lambda of, weights=None: np.bincount(of, weights, minlength=rows).astype(np.int64)
    prefix = hasher.prefix(data)
    line_row, line_chars, again = _lines(hasher, prefix, data, bounds, starts, chars)
    figures = [count(row), count(row, chars), count(np.searchsorted(bounds, np.flatnonzero(SYMBOLS[data]), "right") - 1), count(line_row[again])]
    grams = {n: _covered(hasher.hashes(prefix, starts, ends), row, n) for n in {WINDOW, *lengths}}
    figures += [count(row[grams[WINDOW]]), count(line_row[again], line_chars[again])]
    return np.stack(figures + [count(row[grams[n]], chars[grams[n]]) for n in lengths], axis=1)


def _lines(hasher, prefix, data, bounds, word_starts, chars):
    """Row and word characters of each line with a word, and whether an equal line comes before it in its text."""
    breaks = np.flatnonzero(data == 10)
    starts, ends = np.sort(np.concatenate([bounds[:-1], breaks + 1])), np.sort(np.concatenate([breaks, bounds[1:]]))
    row_of_break = np.searchsorted(bounds, breaks, "right") - 1
    rows = np.sort(np.concatenate([np.arange(len(bounds) - 1), row_of_break]))
    words_before, chars_before = np.searchsorted(word_starts, [starts, ends]), np.concatenate([[0], np.cumsum(chars)])
    with_word = words_before[1] > words_before[0]
    starts, ends, rows = starts[with_word], ends[with_word], rows[with_word]
    keys = mixed(hasher.hashes(prefix, starts, ends) + rows.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
    again = np.ones(len(keys), bool)
    again[np.unique(keys, return_index=True)[1]] = False
    return rows, (chars_before[words_before[1]] - chars_before[words_before[0]])[with_word], again


def _covered(words: np.ndarray, row: np.ndarray, n: int) -> np.ndarray:
    """Marks the words inside n-grams that occur at least twice in their text."""
    cover = np.zeros(len(words) + 1, np.int64)
    windows = len(words) - n + 1
    if windows > 0:
        keys = row[:windows].astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
        for k in range(n):
            keys = keys * np.uint64(0x9E3779B97F4A7C15) + words[k : windows + k]
        whole = np.flatnonzero(row[:windows] == row[n - 1 :])
        found = whole[repeated(mixed(keys[whole]))]
        cover[found] += 1
        cover[found + n] -= 1
    return np.cumsum(cover[:-1]) > 0


def apply_quality_rules(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the measures of ``measure_repetition``, ``base_failed`` (few
    words, or too many in repeated windows) and ``kept`` (passes these and every
    repetition share).  Null and empty texts fail."""
    measured = measure_repetition(docs, text_col)
    too_many = lambda chars, share: chars > F.lit(share) * F.col("word_chars")
    repeats = too_many(F.col("dup_line_chars"), MAX_LINE_SHARE)
    rise = RISE * F.log10(F.greatest(F.col("n_words"), F.lit(RISE_FROM)) / RISE_FROM)
    for k, (n, share) in enumerate(MAX_GRAM_SHARE.items()):
        repeats = repeats | too_many(F.col("dup_gram_chars")[k], share + rise if n == 3 else share)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & ~repeats)
