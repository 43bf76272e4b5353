"""Declared schemas of the landed tables and a reader for them.

Phones, postal codes and SKUs are text with meaningful leading zeros, so no
column is ever inferred.  Tables that the landing process may deliver twice
(identical copies of a keyed row) are read through :func:`distinct_rows`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "chat_events": (
        "arrival_seq BIGINT, received_at TIMESTAMP, team_id STRING, type STRING, event_id STRING, "
        "event_time BIGINT, event STRUCT<type: STRING, subtype: STRING, user: STRING, channel: STRING, "
        "ts: STRING, text: STRING, attachments: ARRAY<STRUCT<text: STRING>>>"
    ),
    "ledger_snapshots": (
        "sheet_id STRING, snapshot_id BIGINT, taken_at TIMESTAMP, row_num BIGINT, cells ARRAY<STRING>"
    ),
    "shop_responses": (
        "response_id BIGINT, run_id STRING, endpoint STRING, request_params STRING, fetched_at TIMESTAMP, "
        "http_status INT, body STRING, request_key STRING"
    ),
    "export_cells": "file_name STRING, sheet_name STRING, row_num BIGINT, cells ARRAY<STRING>",
    "sku_mappings": "source STRING, row_num BIGINT, source_sku STRING, target_sku STRING, updated_by STRING",
    "holidays": "holiday DATE, name STRING",
    "send_receipts": (
        "receipt_id BIGINT, target STRING, message_key STRING, run_id STRING, attempted_at TIMESTAMP, "
        "outcome STRING, response STRING, error STRING"
    ),
    "tracking_feed": (
        "update_id BIGINT, client_order_no STRING, outbound_id STRING, carrier STRING, tracking_no STRING, "
        "status STRING, updated_at TIMESTAMP, received_at TIMESTAMP"
    ),
    "processed_keys": "kind STRING, key STRING, recorded_at TIMESTAMP",
    "request_ledger": (
        "sheet_id STRING, snapshot_id BIGINT, taken_at TIMESTAMP, row_num BIGINT, cells ARRAY<STRING>"
    ),
    "export_files": "file_name STRING, modified_at TIMESTAMP, content BINARY",
}

# Keys under which a landed table may hold identical copies of one row.
COPY_KEYS: dict[str, list[str]] = {
    "ledger_snapshots": ["sheet_id", "snapshot_id", "row_num"],
    "export_cells": ["file_name", "row_num"],
    "sku_mappings": ["source", "row_num"],
    "tracking_feed": ["update_id"],
    "request_ledger": ["sheet_id", "snapshot_id", "row_num"],
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def distinct_rows(df: DataFrame, name: str) -> DataFrame:
    """Collapse identical copies of a keyed row to one row."""
    return df.dropDuplicates(COPY_KEYS[name])


def deal_out(df: DataFrame, rows_per_task: int) -> DataFrame:
    """Deal an input with large rows out over all cores, with at most about ``rows_per_task`` rows to a task.

    A parsed row takes many times the space that it has in its compressed file, so tasks are made by
    rows.  The number of splits says little: a file with a single row group can arrive in many splits,
    of which one holds every row.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(parallelism, -(-df.count() // rows_per_task)))


def spread(df: DataFrame) -> DataFrame:
    """Spread an input with fewer splits than the cluster has cores over all cores.

    Work that is CPU-bound per row would otherwise run in a single task when the
    input is small.  Inputs in many splits are left as they are, so no shuffle is
    added at scale; for rows that are large themselves see :func:`deal_out`.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df
