"""Workbook jobs: order-export workbooks -> warehouse template rows, product log and exported workbooks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators import conform as C
from orderflow.operators.common import consecutive_numbers
from orderflow.session import new_run_dir
from orderflow.sinks.files import write_workbooks
from orderflow.sinks.tables import write_and_reload, write_parquet
from orderflow.sources.exports import read_export_cells
from orderflow.sources.exports import workbook_rows as _rows
from orderflow.sources.tables import deal_out, read_table
from orderflow.sources.xlsx import workbook_cells

TEMPLATE_COLUMNS = [t for t, _ in C.HARMONIZE_TARGETS] + ["warehouse_sku"]


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rows(read_export_cells(spark, data_dir))


def workbook_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _records(spark, data_dir).select("file_name", "row_num", "record")


def harmonize_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.harmonize_export(_records(spark, data_dir))


def remap_sku_column(spark: SparkSession, data_dir: str, sku_out: str = C.WAREHOUSE_SKU_COLUMN) -> DataFrame:
    return C.remap_sku_column(_records(spark, data_dir), read_table(spark, data_dir, "sku_mappings"), sku_out)


def project_pairs(spark: SparkSession, data_dir: str, pairs: Sequence[tuple[str, str]] = C.DEFAULT_PAIRS) -> DataFrame:
    return C.project_pairs(_records(spark, data_dir), pairs)


def rename_and_carry(spark: SparkSession, data_dir: str, mapping: Sequence[tuple[str, str]] = C.DEFAULT_RENAMES) -> DataFrame:
    return C.rename_and_carry(_records(spark, data_dir), mapping)


def conform_to_template(spark: SparkSession, data_dir: str, template: Sequence[str] = C.DEFAULT_TEMPLATE) -> DataFrame:
    return C.conform_to_template(_records(spark, data_dir), template)


def sheet_rows(
    spark: SparkSession,
    data_dir: str,
    headers: Sequence[str] = C.PRODUCT_LOG_HEADERS,
    mapping: dict[str, str] | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """All-text rows for a destination sheet, appended to its log table."""
    out_dir = out_dir or new_run_dir(spark, "sheet_rows")
    rows = C.sheet_rows(_records(spark, data_dir), headers, mapping)
    write_parquet(rows, f"{out_dir}/product_log", mode="append")
    return rows


# Row-number block size used to count rows per file in parallel.
NUMBERING_BLOCK = 1 << 16


def with_chunks(rows: DataFrame, max_rows: int) -> DataFrame:
    """Cut each file's rows, in row order, into chunks of ``max_rows`` (chunk 0, 1, ...)."""
    ranked = consecutive_numbers(
        rows, ["row_num"], F.floor(F.col("row_num") / NUMBERING_BLOCK), 1, "_rank", partition_by=["file_name"]
    )
    return ranked.withColumn("chunk", F.floor((F.col("_rank") - 1) / max_rows).cast("int")).drop("_rank")


def _export(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.workbook_export(_records(spark, data_dir), read_table(spark, data_dir, "sku_mappings"))


def export_workbooks(spark: SparkSession, data_dir: str, max_rows: int = 10000, out_dir: str | None = None) -> DataFrame:
    """Cut each file's template rows into chunks of ``max_rows``, write one workbook per chunk, return the manifest."""
    out_dir = out_dir or new_run_dir(spark, "export_workbooks")
    chunked = with_chunks(_export(spark, data_dir), max_rows)
    manifest = write_workbooks(chunked, f"{out_dir}/workbooks", ["file_name", "chunk"], TEMPLATE_COLUMNS, "row_num")
    return write_and_reload(manifest, f"{out_dir}/manifest").select(
        "file_name", "chunk", "row_count", "first_row_num", "last_row_num"
    )


def _publish(records: DataFrame, mappings: DataFrame, max_rows: int, out_dir: str) -> DataFrame:
    """Write template rows, their workbooks with a manifest, and the product log of header-keyed records."""
    rows = write_and_reload(C.workbook_export(records, mappings), f"{out_dir}/rows")
    manifest = write_workbooks(with_chunks(rows, max_rows), f"{out_dir}/workbooks", ["file_name", "chunk"], TEMPLATE_COLUMNS, "row_num")
    write_parquet(manifest, f"{out_dir}/manifest")
    log = C.sheet_rows(records, C.PRODUCT_LOG_HEADERS).select(
        F.current_timestamp().alias("logged_at"), "file_name", "row_num", "cells"
    )
    write_parquet(log, f"{out_dir}/product_log", mode="append")
    return rows.select("file_name", "row_num", *TEMPLATE_COLUMNS)


def workbook_export(spark: SparkSession, data_dir: str, max_rows: int = 10000, out_dir: str | None = None) -> DataFrame:
    """Template rows with remapped SKUs; writes workbooks with a manifest and appends the product log."""
    out_dir = out_dir or new_run_dir(spark, "workbook_export")
    return _publish(_records(spark, data_dir), read_table(spark, data_dir, "sku_mappings"), max_rows, out_dir)


def process_xlsx_exports(spark: SparkSession, data_dir: str, max_rows: int = 10000, out_dir: str | None = None) -> DataFrame:
    """Turn landed XLSX order exports into warehouse template rows, workbooks and a product log.

    A file that is no complete workbook gives no rows; it is listed with its reason in ``unreadable_files``
    under ``out_dir``, beside ``rows``, ``workbooks``, ``manifest`` and ``product_log``.
    """
    out_dir = out_dir or new_run_dir(spark, "xlsx_exports")
    # Few files fit into one split, and each takes a while to read.
    cells = write_and_reload(workbook_cells(deal_out(read_table(spark, data_dir, "export_files"), 50)), f"{out_dir}/cells")
    unreadable = cells.where(F.col("problem").isNotNull()).select("file_name", "problem")
    write_parquet(unreadable, f"{out_dir}/unreadable_files")
    readable = cells.where(F.col("problem").isNull())
    return _publish(_rows(readable), read_table(spark, data_dir, "sku_mappings"), max_rows, out_dir)
