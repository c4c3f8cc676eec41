"""Read the sheet rows of ``.xlsx`` workbooks from their bytes, each file inside a Spark task."""

from __future__ import annotations

import io
import posixpath
import zipfile
from collections.abc import Iterator
from itertools import batched
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sensorscope.context import join_small
from sensorscope.sources.tables import WQ_OPTIONAL, WQ_READINGS

CELLS = ("Timestamp", *WQ_READINGS, *WQ_OPTIONAL)
FIELDS = "file_id bigint, path string, n_sheets int, problem string, sheet_index int, row_no bigint, " + ", ".join(f"`{c}` string" for c in CELLS)
ROWS_AT_ONCE = 10_000


def _related(archive: zipfile.ZipFile, part: str) -> dict[str, tuple[str, str]]:
    """By id, the kind and the path of the parts that a part refers to."""
    folder, name = posixpath.split(part)
    root = ElementTree.fromstring(archive.read(posixpath.join(folder, "_rels", f"{name}.rels")))
    return {
        r.get("Id"): (r.get("Type").rpartition("/")[2], posixpath.normpath(posixpath.join("/", folder, r.get("Target")))[1:])
        for r in root if r.get("TargetMode") != "External"
    }


def _text(node: ElementTree.Element) -> str:
    """Plain text or the joined runs of rich text, without phonetic hints."""
    return "".join(t.text or "" for t in [*node.findall("{*}t"), *node.findall("{*}r/{*}t")])


def _value(cell: ElementTree.Element, shared: list[str]) -> str | None:
    kind, value = cell.get("t", "n"), cell.findtext("{*}v")
    if kind == "inlineStr":
        inline = cell.find("{*}is")
        return None if inline is None else _text(inline)
    if kind == "e" or value is None:
        return None
    if kind == "b":
        return "TRUE" if value == "1" else "FALSE"
    return shared[int(value)] if kind == "s" else value


def _rows(sheet: io.BufferedIOBase, shared: list[str]) -> Iterator[tuple[int, dict[str, str | None]]]:
    """Row numbers with their cells by column letters; a row or cell without a reference follows the one before."""
    number, above = 0, None
    for event, node in ElementTree.iterparse(sheet, ("start", "end")):
        tag = node.tag.rpartition("}")[2]
        if event == "start" and tag == "sheetData":
            above = node
        elif event == "end" and tag == "row":
            number, cells, column = int(node.get("r", number + 1)), {}, 0
            for cell in node.findall("{*}c"):
                column += 1
                if cell.get("r"):
                    column = 0
                    for letter in cell.get("r").rstrip("0123456789"):
                        column = 26 * column + ord(letter) - 64
                cells[column] = _value(cell, shared)
            yield number, cells
            above.clear()


def read_workbook(content: bytes) -> tuple[int, Iterator[tuple]]:
    """The number of sheets, and sheet index, row number and ``CELLS`` of every row below the column names.

    Rows are decoded as they are asked for; a broken part raises an error only when it is reached.
    """
    archive = zipfile.ZipFile(io.BytesIO(content))
    book = next(path for kind, path in _related(archive, "").values() if kind == "officeDocument")
    parts = _related(archive, book)
    shared = [_text(s) for kind, path in parts.values() if kind == "sharedStrings" for s in ElementTree.fromstring(archive.read(path)).findall("{*}si")]
    sheets = ElementTree.fromstring(archive.read(book)).findall("{*}sheets/{*}sheet")

    def rows() -> Iterator[tuple]:
        for index, sheet in enumerate(sheets):
            kind, path = parts[next(v for k, v in sheet.items() if k.endswith("}id"))]
            if kind != "worksheet":
                continue
            columns = {}
            with archive.open(path) as part:
                for number, cells in _rows(part, shared):
                    if number == 1:
                        columns = {(name or "").strip(): column for column, name in cells.items()}
                    elif any(v is not None for v in cells.values()):
                        yield (index, number, *[cells.get(columns.get(c)) for c in CELLS])

    return len(sheets), rows()


def sheet_rows(files: DataFrame) -> DataFrame:
    """All sheet rows of the files, cells as text.

    After its rows each file has one without a ``row_no``, with its number of sheets or with the problem
    that kept it from being read, whatever that was.  A task holds a few thousand rows of a file at a
    time, so a file that breaks late has rows already; :func:`readable_rows` leaves them out.
    """
    schema = StructType.fromDDL(FIELDS)
    arrow = to_arrow_schema(schema)

    def table(rows) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_id, path, content in zip(*(batch.column(c) for c in ("file_id", "path", "content"))):
                own = (file_id.as_py(), path.as_py())
                try:
                    n_sheets, rows = read_workbook(content.as_py() or b"")
                    for some in batched(rows, ROWS_AT_ONCE):
                        yield table([(*own, None, None, *r) for r in some])
                    problem = None
                except Exception as error:
                    n_sheets, problem = None, repr(error)
                yield table([(*own, n_sheets, problem, *[None] * (2 + len(CELLS)))])

    return files.select("file_id", "path", "content").mapInArrow(run, schema)


def readable_rows(decoded: DataFrame) -> DataFrame:
    """The sheet rows of the files that could be read to their end."""
    broken = decoded.where("problem IS NOT NULL").select("file_id").distinct()
    return join_small(decoded.where("row_no IS NOT NULL"), broken, "file_id", how="left_anti")
