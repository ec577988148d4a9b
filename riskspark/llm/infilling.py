"""Rearranges texts so that a model learns to fill in their middle.

Cuts fall between units: runs of the letters A-Z and a-z, and single other
characters.  A wavelet matrix over the classes of all bytes answers how many
units or characters begin before any byte, so both cuts of many texts are found
together by bisection, without a list of the units.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskspark.llm.arrow_columns import text_blocks

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Classes of bytes.  A unit begins at the last two, a character at all but the first.
INSIDE_CHARACTER, INSIDE_WORD, WORD, OTHER = range(4)
LETTER = np.array([c < 128 and chr(c).isalpha() for c in range(256)])
ADDED = "n_units long, form string, prefix_chars long, middle_chars long, output string"


def byte_classes(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The class of each byte of UTF-8 texts that lie one after another with ``bounds``."""
    letter = LETTER[data]
    goes_on = letter.copy()
    goes_on[1:] &= letter[:-1]
    goes_on[bounds[:-1][bounds[:-1] < len(data)]] = False
    return np.where(letter, np.where(goes_on, INSIDE_WORD, WORD), np.where(data >> 6 == 2, INSIDE_CHARACTER, OTHER)).astype(np.uint8)


class ClassRanks:
    """Wavelet matrix over two-bit classes: two bit vectors, the second in the order
    in which the first sorts, with counts of the ones before every 64 bits."""

    def __init__(self, classes: np.ndarray):
        self.levels = []
        for bit in (1, 0):
            ones = (classes >> bit & 1).astype(bool)
            packed = np.zeros(len(ones) // 64 + 1, np.uint64)
            packed.view(np.uint8)[: (len(ones) + 7) // 8] = np.packbits(ones, bitorder="little")
            before = np.cumsum(np.bitwise_count(packed), dtype=np.int64) - np.bitwise_count(packed)
            self.levels.append((packed, before, len(ones) - int(ones.sum())))
            classes = np.concatenate([classes[~ones], classes[ones]])

    def rank(self, kind: int, at: np.ndarray) -> np.ndarray:
        """How many bytes of class ``kind`` lie before each position of ``at``."""
        start = np.zeros(1, np.int64)
        for bit, (packed, before, zeros) in zip((1, 0), self.levels):
            ones = [before[x >> 6] + np.bitwise_count(packed[x >> 6] & ((np.uint64(1) << (x & 63).astype(np.uint64)) - np.uint64(1))) for x in (start, at)]
            start, at = (zeros + n for n in ones) if kind >> bit & 1 else (x - n for x, n in zip((start, at), ones))
        return at - start

    def units(self, at: np.ndarray) -> np.ndarray:
        return self.rank(WORD, at) + self.rank(OTHER, at)

    def characters(self, at: np.ndarray) -> np.ndarray:
        return at - self.rank(INSIDE_CHARACTER, at)

    def cut(self, start: np.ndarray, end: np.ndarray, units: np.ndarray) -> np.ndarray:
        """Where in each [start, end] its first ``units`` units end: the last position
        with no more than these before it."""
        most = self.units(start) + units
        while (start < end).any():
            middle = (start + end + 1) // 2
            fits = self.units(middle) <= most
            start, end = np.where(fits, middle, start), np.where(fits, end, middle - 1)
        return start


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1, plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """``docs`` with ``output``, its ``form`` and the sizes behind it.

    Two cuts, drawn evenly over the gaps between units, part a text into prefix,
    middle and suffix.  Form psm puts the suffix before the middle, spm (for
    ``spm_percent`` of the rearranged texts) before the prefix too, and plain (for
    ``plain_percent``) leaves the text as it is.  Texts that are empty or contain a
    mark are always plain, and a null text counts as an empty one.  ``n_units`` counts the units; ``prefix_chars`` and ``middle_chars`` are null for
    plain.  Draws depend on ``seed`` and the id alone, a null id being an empty
    string, so repeated rows come out alike.  Columns of ``docs`` with one of the
    added names are replaced.
    """
    added = StructType.fromDDL(ADDED)
    taken = {f.name for f in added}
    held = [c for c in docs.columns if c.lower() not in taken]
    given = docs.select(F.struct(*[f"`{c}`" for c in held]).alias("row"), F.coalesce(F.col(f"`{id_col}`").cast("string"), F.lit("")).alias("id"),
                        F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, row, rows = batch.column(1).to_pylist(), 0, []
            for data, bounds in text_blocks(batch.column(2)):
                draws = np.array([_draws(seed, x) for x in ids[row : row + len(bounds) - 1]])
                rows += _rearranged(data, bounds, draws, plain_percent, spm_percent)
                row += len(bounds) - 1
            arrays = [pa.array(x, f) for x, f in zip(zip(*rows), [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()])] if rows else []
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names=["row", *added.names])

    out = given.mapInArrow(run, StructType([given.schema["row"], *added]))
    return out.select(*[F.col(f"row.`{c}`") for c in held], *added.names)


def _draws(seed: int, key: str) -> tuple[int, ...]:
    digest = hashlib.sha256(f"{seed}:{key}".encode()).digest()
    return tuple(int.from_bytes(digest[k : k + 4]) for k in (0, 4, 8, 12))


def _rearranged(data: np.ndarray, bounds: np.ndarray, draws: np.ndarray, plain_percent: int, spm_percent: int) -> list[tuple]:
    ranks = ClassRanks(byte_classes(data, bounds))
    start, end = bounds[:-1], bounds[1:]
    n = ranks.units(end) - ranks.units(start)
    cuts = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
    first, second = (ranks.cut(start, end, cuts[:, k]) for k in (0, 1))
    at = [ranks.characters(x) for x in (start, first, second)]
    plain, spm = draws[:, 2] % 100 >= 100 - plain_percent, draws[:, 3] % 100 < spm_percent
    whole, rows = data.tobytes(), []
    columns = [x.tolist() for x in (n, start, first, second, end, at[1] - at[0], at[2] - at[1], plain, spm)]
    for units, a, b, c, d, prefix_chars, middle_chars, as_is, suffix_first in zip(*columns, strict=True):
        text = whole[a:d].decode()
        if as_is or not text or PREFIX in text or SUFFIX in text or MIDDLE in text:
            rows.append((units, "plain", None, None, text))
            continue
        prefix, middle, suffix = (whole[x:y].decode() for x, y in ((a, b), (b, c), (c, d)))
        output = f"{SUFFIX}{suffix}{PREFIX}{prefix}" if suffix_first else f"{PREFIX}{prefix}{SUFFIX}{suffix}"
        rows.append((units, "spm" if suffix_first else "psm", prefix_chars, middle_chars, f"{output}{MIDDLE}{middle}"))
    return rows


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` turned into ``output``.  Marks occur in
    rearranged texts only where they were put, so the parts can be told apart."""
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return F.when(form == "psm", F.concat(part[1], part[3], part[2])).when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output)
