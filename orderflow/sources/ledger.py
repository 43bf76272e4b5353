"""The pickup ledger sheet, landed as weekly snapshots of a ragged grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.text import cell, nonblank
from orderflow.sources.tables import read_table

# Ledger columns A..I by position, then the watched columns L (arrival mark) and M (tracking number).
LEDGER_COLUMNS = (
    "serial", "name", "phone", "postal_code", "address", "box_count", "note", "received_date", "desired_date",
)
ARRIVAL_CELL = 12
TRACKING_CELL = 13


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ledger_snapshots")


def width_of(cells: str = "cells") -> F.Column:
    """Position of the last non-blank cell among A..I (0 if none): the width of the sheet's A:I range."""
    positions = F.transform(F.slice(F.col(cells), 1, 9), lambda x, i: F.when(nonblank(x), i + 1))
    return F.coalesce(F.array_max(positions), F.lit(0)).cast("int")


def ledger_named(ledger: DataFrame) -> DataFrame:
    """Named columns A..I, L and M for every data row (row 2 on) of every snapshot."""
    rows = ledger.where(F.col("row_num") >= 2)
    named = [cell("cells", i + 1).alias(n) for i, n in enumerate(LEDGER_COLUMNS)]
    return rows.select(
        "sheet_id", "snapshot_id", "row_num", *named,
        cell("cells", ARRIVAL_CELL).alias("arrival_mark"),
        cell("cells", TRACKING_CELL).alias("tracking_no"),
        width_of().alias("width"),
    )
