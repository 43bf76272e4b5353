"""File sinks: a CSV with a byte-order mark, and single-sheet XLSX workbooks.

Workbooks are written inside executor tasks: plain text cells in one sheet, which
is what warehouse upload templates use.
"""

from __future__ import annotations

import hashlib
import io
import os
import re
import sys
import uuid
import zipfile
from xml.sax.saxutils import escape

import pandas as pd
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BOM = "﻿"

# Task-side code here is shipped by value, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def write_csv_with_bom(df: DataFrame, path: str, header: tuple[str, str]) -> DataFrame:
    """Write two columns as CSV with a header line whose first name carries a UTF-8 BOM.

    The result is one file with standard quoting: a quote inside a value is doubled.
    """
    out = df.toDF(BOM + header[0], header[1]).coalesce(1)
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", '""')
        .option("escape", '"')
        .csv(path)
    )
    return read_csv_with_bom(df.sparkSession, path)


def read_csv_with_bom(spark: SparkSession, path: str) -> DataFrame:
    raw = (
        spark.read.option("header", True)
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", "")
        .option("escape", '"')
        .option("multiLine", True)
        .csv(path)
    )
    a, b = raw.columns[:2]
    # A mapping dimension holds no NULLs: an empty field is the empty string.
    return raw.select(
        F.coalesce(F.col(f"`{a}`"), F.lit("")).alias("source_sku"),
        F.coalesce(F.col(f"`{b}`"), F.lit("")).alias("target_sku"),
    )


_CONTENT_TYPES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
    '<Override PartName="/xl/worksheets/sheet1.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
    "</Types>"
)
_ROOT_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" Target="xl/workbook.xml"/>'
    "</Relationships>"
)
_WORKBOOK = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
    '<sheets><sheet name="{name}" sheetId="1" r:id="rId1"/></sheets></workbook>'
)
_WORKBOOK_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" Target="worksheets/sheet1.xml"/>'
    "</Relationships>"
)
_ILLEGAL_XML = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f]")


def _column_letter(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def xlsx_bytes(rows: list[list[str | None]], sheet_name: str = "Sheet1") -> bytes:
    """A single-sheet workbook of text cells (None leaves the cell empty)."""
    parts = []
    for r, row in enumerate(rows, 1):
        cells = []
        for c, value in enumerate(row):
            if value is None or value == "":
                continue
            text = escape(_ILLEGAL_XML.sub("", str(value)))
            cells.append(f'<c r="{_column_letter(c)}{r}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>')
        parts.append(f'<row r="{r}">{"".join(cells)}</row>')
    sheet = (
        '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
        '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
        + "".join(parts)
        + "</sheetData></worksheet>"
    )
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("[Content_Types].xml", _CONTENT_TYPES)
        z.writestr("_rels/.rels", _ROOT_RELS)
        z.writestr("xl/workbook.xml", _WORKBOOK.format(name=escape(sheet_name, {'"': "&quot;"})))
        z.writestr("xl/_rels/workbook.xml.rels", _WORKBOOK_RELS)
        z.writestr("xl/worksheets/sheet1.xml", sheet)
    return buf.getvalue()


def save_file(folder: str, name: str, data: bytes) -> str:
    """Write a file into a folder of any file system that pyarrow knows, and return its path.

    The data go to a temporary name first, so that a reader never meets half a file, and a repeated
    task replaces the whole one.
    """
    if folder.startswith("file:"):
        folder = "/" + folder[len("file:"):].lstrip("/")
    system, root = fs.FileSystem.from_uri(folder)
    system.create_dir(root, recursive=True)
    draft = f"{root}/.{uuid.uuid4().hex}.tmp"
    with system.open_output_stream(draft) as out:
        out.write(data)
    system.move(draft, f"{root}/{name}")
    return f"{folder.rstrip('/')}/{name}"


def workbook_name(file_name: str, chunk: int) -> str:
    """Name of a source file's workbook; files of the same name in different folders get different ones."""
    stem = os.path.splitext(os.path.basename(file_name))[0]
    return f"{stem[:60]}-{hashlib.sha256(file_name.encode()).hexdigest()[:16]}__part{chunk:04d}.xlsx"


def write_workbooks(chunks: DataFrame, folder: str, key_cols: list[str], value_cols: list[str], order_col: str) -> DataFrame:
    """Write one workbook per group of ``key_cols`` (header = ``value_cols``) and return a manifest.

    Each group is written by one task; callers bound group size (for example
    by cutting files into chunks of at most N rows).
    """
    manifest_schema = (
        "file_name STRING, chunk INT, row_count BIGINT, first_row_num BIGINT, last_row_num BIGINT, path STRING"
    )

    def write(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order_col)
        file_name = str(pdf["file_name"].iloc[0])
        chunk = int(pdf["chunk"].iloc[0])
        rows = [value_cols] + [[None if pd.isna(v) else str(v) for v in r] for r in pdf[value_cols].itertuples(index=False)]
        target = save_file(folder, workbook_name(file_name, chunk), xlsx_bytes(rows))
        return pd.DataFrame(
            [(file_name, chunk, len(pdf), int(pdf[order_col].min()), int(pdf[order_col].max()), target)],
            columns=["file_name", "chunk", "row_count", "first_row_num", "last_row_num", "path"],
        )

    return chunks.groupBy(*key_cols).applyInPandas(write, manifest_schema)
