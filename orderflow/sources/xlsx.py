"""Reading landed XLSX workbooks: the first sheet's cells as text, damaged files set aside with a reason."""

from __future__ import annotations

import io
import posixpath
import sys
import zipfile
from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_LINK = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_OFFICE_DOCUMENT = "http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument"
#: Rows that leave the parser at once.
BATCH_ROWS = 4096
CELLS_SCHEMA = "file_name STRING, sheet_name STRING, row_num BIGINT, cells ARRAY<STRING>, problem STRING"

# Task-side code here is shipped by value, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Sheet(NamedTuple):
    name: str
    rows: list[tuple[int, list[str]]]  # row number from 1, cells without trailing empty ones


def _related(book: zipfile.ZipFile, part: str) -> dict[str, tuple[str, str]]:
    """Id -> (type, full part name) of everything that ``part`` refers to."""
    folder, name = posixpath.split(part)
    root = ET.fromstring(book.read(posixpath.join(folder, "_rels", f"{name}.rels")))
    return {x.get("Id", ""): (x.get("Type", ""), posixpath.normpath(posixpath.join("/", folder, x.get("Target", ""))).lstrip("/")) for x in root}


def _text(node: ET.Element) -> str:
    """The text of a string item: its own, or its runs joined; reading aids for the characters don't count."""
    return "".join(t.text or "" for x in node if x.tag in (f"{_MAIN}t", f"{_MAIN}r") for t in x.iter(f"{_MAIN}t"))


def plain_number(text: str) -> str:
    """A stored number as a plain decimal, without exponent or trailing zeros."""
    out = format(Decimal(text), "f")
    out = out.rstrip("0").rstrip(".") if "." in out else out
    return "0" if out == "-0" else out


def _column(reference: str) -> int:
    number = 0
    for letter in reference.rstrip("0123456789"):
        number = 26 * number + ord(letter) - 64
    return number - 1


def _value(cell: ET.Element, shared: list[str]) -> str:
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        return "".join(_text(x) for x in cell.findall(f"{_MAIN}is"))
    text = cell.findtext(f"{_MAIN}v") or ""
    if kind == "s":
        return shared[int(text)] if text else ""
    return plain_number(text) if kind == "n" and text else text


def first_sheet(content: bytes) -> Sheet:
    """The sheet that the workbook lists first, wherever the file keeps it."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        main = next(part for kind, part in _related(book, "").values() if kind == _OFFICE_DOCUMENT)
        links = _related(book, main)
        strings = [part for kind, part in links.values() if kind.endswith("/sharedStrings")]
        shared = [_text(x) for x in ET.fromstring(book.read(strings[0]))] if strings else []
        listed = ET.fromstring(book.read(main)).find(f"{_MAIN}sheets/{_MAIN}sheet")
        rows, number = [], 0
        with book.open(links[listed.get(_LINK)][1]) as part:
            for _, row in ET.iterparse(part):
                if row.tag != f"{_MAIN}row":
                    continue
                number, cells, at = int(row.get("r", number + 1)), {}, -1
                for cell in row.iter(f"{_MAIN}c"):
                    at = _column(cell.get("r")) if cell.get("r") else at + 1
                    cells[at] = _value(cell, shared)
                width = max((at + 1 for at, text in cells.items() if text), default=0)
                rows.append((number, [cells.get(at, "") for at in range(width)]))
                row.clear()
    if not rows or rows[0][0] != 1:
        rows.insert(0, (1, []))  # a blank header is not stored
    return Sheet(listed.get("name"), rows)


def _problem(content: bytes | None) -> str | None:
    """Why a file can't be a workbook, if its first bytes tell."""
    if not content:
        return "empty file"
    if content.lstrip()[:1] == b"<":
        return "web page or other markup instead of a workbook"
    return None if content[:2] == b"PK" else "not a workbook"


def workbook_cells(files: DataFrame) -> DataFrame:
    """Cells of each file's first sheet: file_name, sheet_name, row_num, cells.

    ``files`` has ``file_name`` and ``content``.  A file that is no complete workbook gives one row with
    a ``problem`` and nothing else; in all others ``problem`` is null.  One task reads one file whole, and
    files are as large as spreadsheet programs allow.
    """
    names = [field.split()[0] for field in CELLS_SCHEMA.split(", ")]
    kinds = [pa.string(), pa.string(), pa.int64(), pa.list_(pa.string()), pa.string()]

    def rows_of(name: str, content: bytes | None) -> list[tuple]:
        problem = _problem(content)
        if not problem:
            try:
                sheet = first_sheet(content)
                return [(name, sheet.name, number, cells, None) for number, cells in sheet.rows]
            except Exception as error:  # whatever is wrong inside of one file must not stop the others
                problem = f"damaged workbook: {type(error).__name__}: {error}"
        return [(name, None, None, None, problem)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("file_name"), batch.column("content"), strict=True):
                rows = rows_of(name.as_py(), content.as_py())
                for at in range(0, len(rows), BATCH_ROWS):
                    columns = zip(*rows[at : at + BATCH_ROWS], strict=True)
                    yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)], names)

    return files.select("file_name", "content").mapInArrow(run, CELLS_SCHEMA)


def read_workbooks(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """Cell rows of all workbooks in a folder and the folders in it; ``file_name`` is the path from there, ``problem`` as above."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(path)
    root = "/" + path.split(":", 1)[-1].strip("/") + "/"
    return workbook_cells(files.select(F.substring_index("path", root, -1).alias("file_name"), "content"))
