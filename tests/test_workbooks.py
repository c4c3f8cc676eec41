import io
import zipfile

from sensorscope.plans import cleaning
from sensorscope.sources.workbooks import read_workbook, readable_rows, sheet_rows

REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _workbook_text():
    with zipfile.ZipFile(io.BytesIO(_workbook())) as archive:
        return archive.read("xl/two.xml").decode()


def _workbook(**changed):
    """A small workbook made up for the test: its first sheet lies in the second part."""
    sheet = """<worksheet><sheetData><row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="inlineStr"><is><t>Timestamp</t></is></c></row>
        <row r="3"><c r="A3"><f>1+6</f><v>7.1</v></c><c r="C3" t="s"><v>1</v></c></row><row r="4"><c r="A4" t="e"><v>#REF!</v></c><c r="C4"><v>45292.5</v></c></row></sheetData></worksheet>"""
    parts = {
        "_rels/.rels": f'<R><r Id="a" Type="{REL}/officeDocument" Target="xl/workbook.xml"/></R>',
        "xl/_rels/workbook.xml.rels": f'<R><r Id="x" Type="{REL}/worksheet" Target="/xl/two.xml"/><r Id="y" Type="{REL}/worksheet" Target="one.xml"/><r Id="z" Type="{REL}/sharedStrings" Target="s.xml"/></R>',
        "xl/workbook.xml": f'<w xmlns:r="{REL}"><sheets><sheet r:id="x"/><sheet r:id="y"/></sheets></w>',
        "xl/s.xml": "<sst><si><t>ph</t></si><si><r><t>1-2-</t></r><r><t>2024 0:05</t></r></si></sst>",
        "xl/two.xml": sheet, "xl/one.xml": "<worksheet><sheetData/></worksheet>",
    }
    parts |= {name.replace("_", "/") + ".xml": text for name, text in changed.items()}
    with zipfile.ZipFile(out := io.BytesIO(), "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return out.getvalue()


def test_workbook_cells_and_broken_files(spark):
    n_sheets, rows = read_workbook(_workbook())
    assert n_sheets == 2 and [r[:4] for r in rows] == [(0, 3, "1-2-2024 0:05", "7.1"), (0, 4, "45292.5", None)]
    files = spark.createDataFrame([(1, "a", _workbook()), (2, "b", _workbook()[:200]), (3, "c", b"")], "file_id bigint, path string, content binary")
    found = sheet_rows(files).collect()
    assert [r["file_id"] for r in found if r["row_no"]] == [1, 1] and [r["file_id"] for r in found if r["problem"]] == [2, 3]


def test_any_broken_part_is_recorded_and_costs_no_other_file(spark):
    # made-up damage: a sheet that breaks off after its rows, and a reference without a type
    late = _workbook(xl_two=_workbook_text()[:-30])
    untyped = _workbook()
    with zipfile.ZipFile(io.BytesIO(untyped)) as archive, zipfile.ZipFile(out := io.BytesIO(), "w") as copy:
        for name in archive.namelist():
            copy.writestr(name, archive.read(name).replace(b' Type=', b' Kind='))
    files = spark.createDataFrame([(1, "a", _workbook()), (2, "b", late), (3, "c", out.getvalue()), (4, "d", None)], "file_id bigint, path string, content binary")
    decoded = sheet_rows(files)
    assert sorted(r["file_id"] for r in decoded.where("problem IS NOT NULL").collect()) == [2, 3, 4]
    assert [r["file_id"] for r in readable_rows(decoded).collect()] == [1, 1]


def test_rows_come_while_the_sheet_is_read():
    rows = "".join(f'<row r="{k}"><c r="A{k}"><v>{k}</v></c></row>' for k in range(2, 50_000))
    _, found = read_workbook(_workbook(xl_two=f'<worksheet><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>ph</t></is></c></row>{rows}<broken'))
    assert next(found)[:2] == (0, 2)


def test_workbook_files_to_readings(spark, sf001):
    rows = cleaning.workbook_files_to_readings(spark, sf001).collect()
    assert len(rows) > 1000 and sorted(r["position"] for r in rows) == list(range(1, len(rows) + 1))
    assert len({(r["file_id"], r["sheet_index"], r["row_no"]) for r in rows}) == len(rows)
