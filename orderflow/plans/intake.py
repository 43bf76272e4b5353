"""Intake jobs: landed chat events -> pickup requests -> ledger rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators import intake as I
from orderflow.operators import pickups as P
from orderflow.operators import reports as R
from orderflow.session import new_run_dir
from orderflow.sinks.tables import commit_together, committed, write_and_reload, write_parquet
from orderflow.sources.chat import scan_chat_events as _scan
from orderflow.sources.ledger import read_ledger
from orderflow.sources.tables import SCHEMAS, read_table

REQUEST_COLUMNS = [
    "event_key", "arrival_seq", "line_no", "name", "phone", "postal_code", "address", "desired_date", "box_count",
    "received_date",
]
LEDGER_ROW_COLUMNS = [
    "arrival_seq", "line_no", "box_no", "name", "phone", "postal_code", "address", "box_count", "received_date",
    "desired_date",
]


def scan_chat_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scan(spark, data_dir)


def event_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.event_keys(_scan(spark, data_dir))


def _deduped(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.dedup_events(_scan(spark, data_dir))


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _deduped(spark, data_dir).select(
        "event_key", "arrival_seq", "received_at", "event_type", "ts", "event_time", "text", "attachments"
    )


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.message_texts(_deduped(spark, data_dir))


def message_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _messages(spark, data_dir).select("event_key", "arrival_seq", "received_at", "ts", "event_time", "clean_text")


def request_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.request_lines(_messages(spark, data_dir)).select("event_key", "arrival_seq", "line_no", "line")


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.parse_pickup_requests(I.request_lines(_messages(spark, data_dir)))


def parse_pickup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return _requests(spark, data_dir).select(*REQUEST_COLUMNS)


def received_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.received_dates(_messages(spark, data_dir))


def expand_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.expand_boxes(_requests(spark, data_dir)).select("event_key", "arrival_seq", "line_no", "box_no", "cells")


def first_empty_row(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.first_empty_row(read_ledger(spark, data_dir))


def default_sheet(ledger: DataFrame) -> str:
    """The ledger sheet new requests go to when none is named: the first sheet id in order."""
    row = ledger.select(F.min("sheet_id").alias("s")).first()
    return row["s"] if row and row["s"] is not None else "ledger"


def assign_ledger_rows(
    spark: SparkSession, data_dir: str, sheet_id: str | None = None, placement: str = "append", out_dir: str | None = None
) -> DataFrame:
    """Place new box rows in the ledger sheet and write the sheet's next snapshot."""
    ledger = read_ledger(spark, data_dir)
    sheet_id = sheet_id or default_sheet(ledger)
    boxes = I.expand_boxes(_requests(spark, data_dir))
    out_dir = out_dir or new_run_dir(spark, "assign_ledger_rows")
    placed = write_and_reload(I.assign_ledger_rows(boxes, ledger, sheet_id, placement), f"{out_dir}/placed")
    snapshot = I.new_ledger_snapshot(ledger, placed, sheet_id, F.current_timestamp())
    write_parquet(snapshot, f"{out_dir}/ledger_snapshot")
    return placed.select("sheet_id", "row_num", "event_key", "line_no", "box_no", "cells")


def intake_ledger_rows(
    spark: SparkSession,
    data_dir: str,
    sheet_id: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Events -> ledger box rows, skipping keys processed before (stored keys and this job's own).

    Adds to three tables under ``out_dir``: ``keys`` (new event keys of any type), ``ledger_rows`` (the
    box rows) and ``ledger_snapshot`` (the sheet with the rows appended after its last used row).  The
    rows of a run count in all three or, if it stopped halfway, in none, and the next run takes its
    events up again.  Running again with the same ``out_dir`` returns no rows.
    """
    out_dir = out_dir or new_run_dir(spark, "intake")
    stored = read_table(spark, data_dir, "processed_keys").unionByName(committed(spark, out_dir, "keys", SCHEMAS["processed_keys"]))
    seen = stored.where(F.col("kind") == "event").select(F.col("key").alias("event_key")).distinct()
    # Staged once: the keys and the box rows both come from it, so the dedup shuffle runs once.
    fresh = write_and_reload(_deduped(spark, data_dir).join(seen, "event_key", "left_anti"), f"{out_dir}/fresh_staging")
    new_keys = fresh.select(F.lit("event").alias("kind"), F.col("event_key").alias("key"), F.col("received_at").alias("recorded_at"))
    run_rows = I.expand_boxes(I.parse_pickup_requests(I.request_lines(I.message_texts(fresh))))
    rows = write_and_reload(run_rows.select(*LEDGER_ROW_COLUMNS, "event_key", "cells"), f"{out_dir}/ledger_rows_staging")
    ledger = read_ledger(spark, data_dir).unionByName(committed(spark, out_dir, "ledger_snapshot", SCHEMAS["ledger_snapshots"]))
    written = _append_to_ledger(rows, ledger, sheet_id or default_sheet(ledger), out_dir, {"keys": new_keys})
    return written["ledger_rows"]


def _append_to_ledger(
    rows: DataFrame, ledger: DataFrame, sheet_id: str, out_dir: str, more: dict[str, DataFrame] | None = None
) -> dict[str, DataFrame]:
    """Write box rows and the sheet's next snapshot, which has them after its last used row, together with ``more`` tables."""
    placed = write_and_reload(I.assign_ledger_rows(rows, ledger, sheet_id, "append"), f"{out_dir}/placed_staging")
    snapshot = I.new_ledger_snapshot(ledger, placed, sheet_id, F.current_timestamp())
    return commit_together({"ledger_snapshot": snapshot, "ledger_rows": rows.select(*LEDGER_ROW_COLUMNS), **(more or {})}, out_dir)


def recover_lost_requests(
    spark: SparkSession, data_dir: str, sheet_id: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Write the box rows of requests whose event key is stored although the ledger never got them.

    The ledger is ``request_ledger`` with what this job appended to it before.  Rows go to ``sheet_id``, by
    default the ledger's last sheet, after its last used row.  Adds to ``ledger_rows`` and
    ``ledger_snapshot`` under ``out_dir``, both or neither; a second run with the same folder finds nothing.
    """
    out_dir = out_dir or new_run_dir(spark, "recover_requests")
    ledger = read_table(spark, data_dir, "request_ledger").unionByName(
        committed(spark, out_dir, "ledger_snapshot", SCHEMAS["request_ledger"])
    )
    lost = I.lost_requests(_requests(spark, data_dir), read_table(spark, data_dir, "processed_keys"), ledger)
    rows = write_and_reload(I.expand_boxes(lost).select(*LEDGER_ROW_COLUMNS, "event_key", "cells"), f"{out_dir}/lost_staging")
    if rows.isEmpty():
        return rows.select(*LEDGER_ROW_COLUMNS)
    sheet_id = sheet_id or ledger.agg(F.max("sheet_id")).first()[0] or "ledger"
    return _append_to_ledger(rows, ledger, sheet_id, out_dir)["ledger_rows"]


def daily_pickup_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_pickup_volume(_requests(spark, data_dir))


def late_event_report(spark: SparkSession, data_dir: str, threshold_s: int = 86400) -> DataFrame:
    return R.late_event_report(read_table(spark, data_dir, "chat_events"), threshold_s)


def intake_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chat pickup requests against the ledger's latest rows, per phone and desired date."""
    from orderflow.sources.ledger import ledger_named

    return R.intake_reconciliation(_requests(spark, data_dir), ledger_named(read_ledger(spark, data_dir)))


def pickup_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pickup request from its chat post to the arrival of its boxes."""
    return P.pickup_lifecycle(_requests(spark, data_dir), read_table(spark, data_dir, "request_ledger"))


def book_pickups(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One carrier booking per customer stop and date for all boxes that wait in the ledger.

    Writes the bookings as requests to ``carrier_outbox`` under ``out_dir``.
    """
    out_dir = out_dir or new_run_dir(spark, "book_pickups")
    pickups = write_and_reload(P.open_pickups(read_table(spark, data_dir, "request_ledger")), f"{out_dir}/pickups")
    stop = F.concat_ws("|", "phone", "postal_code", "address", "desired_date")
    body = F.to_json(F.struct("name", "phone", "postal_code", "address", "desired_date", "boxes"))
    write_parquet(pickups.select(F.lit("carrier").alias("target"), stop.alias("message_key"), body.alias("payload")), f"{out_dir}/carrier_outbox")
    return pickups
