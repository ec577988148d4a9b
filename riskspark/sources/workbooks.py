"""Read a folder of spreadsheet workbooks (.xlsx) into one typed table.

The folder is scanned with the ``binaryFile`` source, one workbook per row,
so workbooks are spread over tasks.  Each task opens its workbooks with
``zipfile`` and reads the first sheet as a stream, row by row: shared
strings, inline strings, numbers and booleans, with skipped cells left
empty.  The first row holds the column names; the remaining rows are typed
by the declared schema, matching header names, and the source path is kept.

A task holds the compressed workbook, its table of shared strings and one
batch of rows, never the whole sheet.  The file format ends a sheet after
1,048,576 rows, so one workbook is never too much for one task.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from itertools import islice
from typing import IO
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType, StringType

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
_CELL = re.compile(r"([A-Z]+)(\d+)")
#: Rows of a sheet that are typed and handed to Spark together.
BATCH_ROWS = 10_000


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", _NS)
    rid = sheet.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("p:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise ValueError("workbook has no first sheet")


def _elements(xml: IO[bytes], parent: str, child: str) -> Iterator[ET.Element]:
    """The ``child`` elements right below ``parent``, each dropped after its use."""
    parent, child, around = f"{{{_NS['m']}}}{parent}", f"{{{_NS['m']}}}{child}", None
    for event, element in ET.iterparse(xml, ("start", "end")):
        if event == "start" and element.tag == parent:
            around = element
        elif event == "end" and element.tag == child and around is not None:
            yield element
            around.clear()


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    with z.open("xl/sharedStrings.xml") as xml:
        return ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")) for si in _elements(xml, "sst", "si")]


def sheet_rows(content: bytes) -> Iterator[list[object]]:
    """Cell values of the first sheet, row by row (None for empty cells)."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        strings = _shared_strings(z)
        with z.open(_first_sheet_path(z)) as xml:
            for row in _elements(xml, "sheetData", "row"):
                yield _row_values(row, strings)


def _row_values(row: ET.Element, strings: list[str]) -> list[object]:
    values: dict[int, object] = {}
    for pos, c in enumerate(row.findall("m:c", _NS)):
        ref = c.get("r")
        col = _column_index(_CELL.match(ref).group(1)) if ref else pos
        kind = c.get("t", "n")
        v = c.find("m:v", _NS)
        if kind == "s":
            values[col] = strings[int(v.text)] if v is not None else None
        elif kind == "inlineStr":
            values[col] = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
        elif kind == "b":
            values[col] = None if v is None else v.text == "1"
        elif kind in ("str", "e"):
            values[col] = None if v is None else v.text
        else:
            values[col] = None if v is None or v.text is None else float(v.text)
    width = max(values) + 1 if values else 0
    return [values.get(i) for i in range(width)]


def _typed(values: list[object], schema: StructType) -> pd.DataFrame:
    frame = pd.DataFrame(values, columns=[f.name for f in schema.fields])
    for f in schema.fields:
        kind = f.dataType.simpleString()
        if kind in ("bigint", "int", "smallint"):
            frame[f.name] = pd.to_numeric(frame[f.name], errors="coerce").round().astype("Int64")
        elif kind in ("double", "float"):
            frame[f.name] = pd.to_numeric(frame[f.name], errors="coerce").astype("float64")
        else:
            frame[f.name] = frame[f.name].map(lambda v: None if v is None else (
                str(int(v)) if isinstance(v, float) and v.is_integer() else str(v)))
    return frame


def read_workbooks(spark: SparkSession, path: str, schema: StructType, pattern: str = "*.xlsx") -> DataFrame:
    """One typed row per data row of the first sheet of every workbook under
    ``path``; columns are matched to ``schema`` by header name (missing
    columns are NULL) and ``source_file`` names the workbook."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).option(
        "recursiveFileLookup", "true").load(path).select("path", "content")
    names = [f.name for f in schema.fields]
    out_schema = StructType([StructField("source_file", StringType(), True), *schema.fields])

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for file_path, content in zip(pdf["path"], pdf["content"]):
                rows = sheet_rows(bytes(content))
                header = [None if h is None else str(h).strip() for h in next(rows, [])]
                index = {h: i for i, h in enumerate(header) if h}
                filled = (r for r in rows if any(v is not None for v in r))
                while batch := list(islice(filled, BATCH_ROWS)):
                    values = [[r[index[n]] if n in index and index[n] < len(r) else None for n in names] for r in batch]
                    frame = _typed(values, schema)
                    frame.insert(0, "source_file", file_path)
                    yield frame

    return files.mapInPandas(parse, out_schema)
