"""Row versions of the pickup ledger, in place of a full copy of every sheet each week."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.sources.tables import distinct_rows


def ledger_versions(ledger: DataFrame) -> DataFrame:
    """One row for each run of neighbouring snapshots in which a sheet row has the same cells.

    ``first_snapshot`` and ``last_snapshot`` bound the run, ``valid_from`` is when the first was taken and
    ``is_current`` tells whether the sheet's latest snapshot still has the version.  A row that changes
    back, or returns after it was gone, starts a new version.
    """
    rows = distinct_rows(ledger, "ledger_snapshots")
    in_sheet = Window.partitionBy("sheet_id").orderBy("snapshot_id")
    snapshots = rows.select("sheet_id", "snapshot_id").distinct().select(
        "sheet_id", "snapshot_id", F.row_number().over(in_sheet).alias("place"),
        F.lead("snapshot_id").over(in_sheet).isNull().alias("is_latest"),
    )
    in_row = Window.partitionBy("sheet_id", "row_num").orderBy("place")
    before = F.lag(F.struct("place", "cells")).over(in_row)
    same = before.isNotNull() & (before["place"] == F.col("place") - 1) & before["cells"].eqNullSafe(F.col("cells"))
    marked = rows.join(snapshots, ["sheet_id", "snapshot_id"]).withColumn("starts", (~F.coalesce(same, F.lit(False))).cast("int"))
    runs = marked.withColumn("version", F.sum("starts").over(in_row))
    first = F.min_by(F.struct("taken_at", "cells"), "snapshot_id")
    return runs.groupBy("sheet_id", "row_num", "version").agg(
        F.min("snapshot_id").alias("first_snapshot"), F.max("snapshot_id").alias("last_snapshot"),
        first.alias("first"), F.bool_or("is_latest").alias("is_current"),
    ).select("sheet_id", "row_num", "first_snapshot", "last_snapshot", F.col("first.taken_at").alias("valid_from"), "is_current", "first.cells")


def snapshot_from_history(history: DataFrame, sheet_id: str, snapshot_id: int) -> DataFrame:
    """The rows (row_num, cells) that a sheet had in one of its snapshots."""
    there = (F.col("first_snapshot") <= snapshot_id) & (F.col("last_snapshot") >= snapshot_id)
    return history.where((F.col("sheet_id") == sheet_id) & there).select("row_num", "cells")
