import tracemalloc
import zipfile

from pyspark.sql.types import StructType

from riskspark.sources.workbooks import read_workbooks, sheet_rows

# A hand-made workbook: shared strings, an inline string, numbers and a skipped cell.
_SHEET = """<?xml version="1.0" encoding="UTF-8"?>
<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>
<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="inlineStr"><is><t>note</t></is></c></row>
<row r="2"><c r="A2"><v>2001</v></c><c r="B2"><v>12.5</v></c><c r="C2" t="s"><v>2</v></c></row>
<row r="3"><c r="A3"><v>2002</v></c><c r="C3" t="inlineStr"><is><t>gap</t></is></c></row>
</sheetData></worksheet>"""
_STRINGS = """<?xml version="1.0" encoding="UTF-8"?>
<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">
<si><t>period</t></si><si><t>value</t></si><si><t>first</t></si></sst>"""
_WORKBOOK = """<?xml version="1.0" encoding="UTF-8"?>
<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"
 xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">
<sheets><sheet name="data" sheetId="1" r:id="rId7"/></sheets></workbook>"""
_RELS = """<?xml version="1.0" encoding="UTF-8"?>
<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">
<Relationship Id="rId7" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet"
 Target="worksheets/data.xml"/></Relationships>"""


def _write(path, sheet=_SHEET):
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("xl/workbook.xml", _WORKBOOK)
        z.writestr("xl/_rels/workbook.xml.rels", _RELS)
        z.writestr("xl/worksheets/data.xml", sheet)
        z.writestr("xl/sharedStrings.xml", _STRINGS)


def test_sheet_cells(tmp_path):
    p = tmp_path / "a.xlsx"
    _write(p)
    rows = list(sheet_rows(p.read_bytes()))
    assert rows == [["period", "value", "note"], [2001.0, 12.5, "first"], [2002.0, None, "gap"]]


def test_folder_to_typed_table(spark, tmp_path):
    for name in ("a.xlsx", "b.xlsx"):
        _write(tmp_path / name)
    (tmp_path / "ignored.txt").write_text("not a workbook")
    df = read_workbooks(spark, str(tmp_path), StructType.fromDDL("period bigint, value double, missing string"))
    got = sorted((r.period, r.value, r.missing) for r in df.collect())
    assert got == [(2001, 12.5, None), (2001, 12.5, None), (2002, None, None), (2002, None, None)]
    assert {r.source_file.rsplit("/", 1)[-1] for r in df.collect()} == {"a.xlsx", "b.xlsx"}


def test_long_sheet_is_read_as_a_stream(spark, tmp_path):
    head, rest = _SHEET.split('<row r="2">')
    lines = "".join(f'<row r="{i}"><c r="A{i}"><v>{i}</v></c><c r="B{i}"><v>{i / 2}</v></c></row>' for i in range(2, 25_002))
    path = tmp_path / "long.xlsx"
    _write(path, head + lines + "</sheetData></worksheet>")
    df = read_workbooks(spark, str(tmp_path), StructType.fromDDL("period bigint, value double"))
    assert df.selectExpr("count(*)", "sum(period)", "sum(value)").first()[:] == (25_000, sum(range(2, 25_002)), sum(range(2, 25_002)) / 2)
    content = path.read_bytes()
    tracemalloc.start()
    assert sum(1 for _ in sheet_rows(content)) == 25_001
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 1 << 20  # the parsed sheet takes over 10 MB
