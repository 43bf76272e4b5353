"""Order-export workbooks landed as cell rows: (file, sheet, row number, cells).

Row 1 of each file is its header.  Files differ in header layout, so every data
row is turned into a record keyed by its file's own header names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.text import nonblank
from orderflow.sources.tables import read_table


def read_export_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_cells")


def header_names(cells: F.Column) -> F.Column:
    """Usable header names in order: non-blank, first occurrence of each name, written as is."""
    indexed = F.transform(cells, lambda h, i: F.struct(h.alias("name"), i.alias("pos")))
    return F.filter(
        indexed, lambda e: nonblank(e["name"]) & (F.array_position(cells, e["name"]) == e["pos"] + 1)
    )


def workbook_rows(export_cells: DataFrame) -> DataFrame:
    """One header-keyed record per data row that has any non-blank cell.

    ``record`` maps each header name to the row's cell at the same position
    (``''`` past the row's end); ``header`` keeps the names in header order.
    """
    headers = export_cells.where(F.col("row_num") == 1).select("file_name", header_names(F.col("cells")).alias("_hdr"))
    data = export_cells.where((F.col("row_num") > 1) & F.exists("cells", lambda c: nonblank(c)))
    joined = data.join(headers, "file_name")
    entries = F.transform(
        "_hdr", lambda e: F.struct(e["name"].alias("key"), F.coalesce(F.get("cells", e["pos"]), F.lit("")).alias("value"))
    )
    return joined.select(
        "file_name", "row_num",
        F.map_from_entries(entries).alias("record"),
        F.transform("_hdr", lambda e: e["name"]).alias("header"),
    )
