"""Columns computed in Arrow batches from one text column."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType


def add_text_columns(df: DataFrame, column: str, added: str, start: Callable[[], Callable[[pa.Array], list[pa.Array]]]) -> DataFrame:
    """``df`` with the columns named in the DDL string ``added``, computed from
    the text in ``column``.

    ``start`` runs once in each task and returns a function from a string array
    without nulls (null texts arrive as empty ones) to one array per added
    column.  Columns of ``df`` with one of the added names are replaced.  There
    is no shuffle, and a task holds one batch at a time.
    """
    new = StructType.fromDDL(added)
    names = {f.name.lower() for f in new}
    held = [f for f in df.schema if f.name.lower() not in names]
    passed, at = df.select(*[f"`{f.name}`" for f in held]), next((k for k, f in enumerate(held) if f.name == column and f.dataType == StringType()), -1)
    if at < 0:
        passed = df.select(*[f"`{f.name}`" for f in held], df[f"`{column}`"].cast("string").alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            arrays = batch.columns[: len(held)] + compute(pc.fill_null(batch.column(at), ""))
            yield pa.RecordBatch.from_arrays(arrays, names=[f.name for f in held] + [f.name for f in new])

    return passed.mapInArrow(run, StructType(held + list(new)))


def whole_rows(df: DataFrame, **columns: str) -> DataFrame:
    """``df`` with each row in one column, ``row``, beside copies of the columns named:
    whatever an operator adds, ``row.*`` gives the caller's columns back unchanged."""
    return df.select(F.struct(*[f"`{c}`" for c in df.columns]).alias("row"), *[F.col(f"`{c}`").alias(name) for name, c in columns.items()])


def text_blocks(texts: pa.Array, max_bytes: int = 1 << 16) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The rows of a string array without nulls in blocks of about ``max_bytes``,
    for which numpy's arrays stay in the processor's cache: (the UTF-8 bytes, the
    row bounds in them).  A longer text is a block by itself, never cut."""
    wide = pa.types.is_large_string(texts.type)
    at = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64) if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8) if len(texts) and at[-1] > at[0] else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(at, at[row] + max_bytes, "right")) - 1)
        yield data[at[row] : at[end]], at[row : end + 1] - at[row]
        row = end
