"""Streaming intake: chat deliveries as they land -> dedup in the state store -> ledger box rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators import intake as I
from orderflow.plans.intake import LEDGER_ROW_COLUMNS, default_sheet
from orderflow.session import new_run_dir
from orderflow.sinks.tables import read_if_exists
from orderflow.sources.chat import flatten_events
from orderflow.sources.ledger import read_ledger
from orderflow.sources.tables import read_table
from orderflow.streaming.common import ROCKSDB_PROVIDER, previous_state, read_stream, run_available, write_batch, write_state

DEDUP_SCHEMA = "event_key STRING, arrival_seq BIGINT, received_at TIMESTAMP"
# Event fields the intake parses.
FRESH_SCHEMA = (
    "event_key STRING, arrival_seq BIGINT, received_at TIMESTAMP, event_type STRING, ts STRING, "
    "event_time BIGINT, text STRING, attachments ARRAY<STRUCT<text: STRING>>, event_id STRING"
)
CURSOR_SCHEMA = "next_row BIGINT"
LEDGER_ROW_SCHEMA = (
    "arrival_seq BIGINT, line_no INT, box_no INT, name STRING, phone STRING, postal_code STRING, address STRING, "
    "box_count BIGINT, received_date STRING, desired_date STRING"
)


def _first_arrivals(spark: SparkSession, data_dir: str, max_files: int | None, columns: list[str]) -> DataFrame:
    """Stream of each never-seen key's first delivery, for output mode ``update``.

    Keys stored before the first start are anti-joined.  For the others an aggregate keeps the first
    delivery in the state store: the smallest ``arrival_seq`` of the micro-batch that brought the key.
    The clock stands still within a micro-batch, and a replay has the same time, so a key is new exactly
    when its first and its last delivery have the same one.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    stored = read_table(spark, data_dir, "processed_keys").where(F.col("kind") == "event").select(
        F.col("key").alias("event_key")
    ).distinct()
    keyed = I.with_event_keys(flatten_events(read_stream(spark, data_dir, "chat_events", max_files)))
    fresh = keyed.select("event_key", *columns, F.current_timestamp().alias("batch_at")).join(stored, "event_key", "left_anti")
    firsts = fresh.groupBy("event_key").agg(
        F.min_by(F.struct(*columns), F.struct("batch_at", "arrival_seq")).alias("first"),
        F.min("batch_at").alias("first_at"), F.max("batch_at").alias("last_at"),
    )
    return firsts.where(F.col("first_at") == F.col("last_at")).select("event_key", "first.*")


def stream_dedup_events(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Deliveries whose key was never seen (earliest arrival per key), with state that survives restarts.

    Keys seen by the stream live in the state store (RocksDB) under the checkpoint, so each micro-batch
    reads only its own keys' state.
    """
    out_dir = out_dir or new_run_dir(spark, "stream_dedup_events")
    rows_path = f"{out_dir}/rows"
    firsts = _first_arrivals(spark, data_dir, max_files, ["arrival_seq", "received_at"])
    run_available(firsts, lambda batch, batch_id: write_batch(batch, rows_path, batch_id), f"{out_dir}/checkpoint", "dedup_events", "update")
    return read_if_exists(spark, rows_path, f"{DEDUP_SCHEMA}, batch_id BIGINT").drop("batch_id")


def _preferred(first: DataFrame, fallback: DataFrame) -> DataFrame:
    """One-row frame ``start``: the single value of ``first`` when it has a row, else that of ``fallback``."""
    both = first.toDF("start").withColumn("_rank", F.lit(0)).unionByName(
        fallback.toDF("start").withColumn("_rank", F.lit(1))
    )
    return both.groupBy().agg(F.min_by("start", "_rank").alias("start"))


def stream_intake_ledger(
    spark: SparkSession, data_dir: str, sheet_id: str | None = None, out_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Chat deliveries become ledger box rows exactly once across batches and restarts.

    Keys seen by the stream are kept in the state store under the checkpoint;
    each batch lands its first arrivals, records their keys (before the
    message-type filter), numbers its box rows from the previous batch's
    cursor (the next free row), appends them and writes its own cursor.
    """
    out_dir = out_dir or new_run_dir(spark, "stream_intake")
    keys_path, rows_path, fresh_path = f"{out_dir}/keys", f"{out_dir}/ledger_rows", f"{out_dir}/fresh_events"
    cursor_path = f"{out_dir}/cursor"
    ledger = read_ledger(spark, data_dir)
    sheet_id = sheet_id or default_sheet(ledger)
    base = I.ledger_start(ledger, sheet_id).select("start")

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Land the batch's first arrivals once; a replayed batch rewrites its own partition.
        write_batch(batch, fresh_path, batch_id)
        fresh = spark.read.schema(FRESH_SCHEMA + ", batch_id BIGINT").parquet(fresh_path).where(
            F.col("batch_id") == batch_id
        ).drop("batch_id")
        write_batch(fresh.select("event_key"), keys_path, batch_id)
        boxes = I.expand_boxes(I.parse_pickup_requests(I.request_lines(I.message_texts(fresh))))
        # The first free row: the previous batch's cursor, else the ledger's append row.
        start = _preferred(previous_state(spark, cursor_path, CURSOR_SCHEMA, batch_id).select("next_row"), base)
        placed = I.assign_ledger_rows(boxes.select(*LEDGER_ROW_COLUMNS, "event_key", "cells"), ledger, sheet_id, start=start)
        rows = boxes.select(*LEDGER_ROW_COLUMNS, "event_key").join(
            placed.select("arrival_seq", "line_no", "box_no", "cells", "sheet_id", "row_num"),
            ["arrival_seq", "line_no", "box_no"],
        )
        write_batch(rows.select(*LEDGER_ROW_COLUMNS, "event_key", "cells", "sheet_id", "row_num"), rows_path, batch_id)
        written = read_if_exists(spark, rows_path, "row_num BIGINT, batch_id BIGINT").where(F.col("batch_id") == batch_id)
        after = written.groupBy().agg((F.max("row_num") + 1).alias("next_row")).where(F.col("next_row").isNotNull())
        write_state(_preferred(after, start).withColumnRenamed("start", "next_row"), cursor_path, batch_id)

    columns = ["arrival_seq", "received_at", "event_type", "ts", "event_time", "text", "attachments", "event_id"]
    firsts = _first_arrivals(spark, data_dir, max_files, columns)
    run_available(firsts, handle, f"{out_dir}/checkpoint", "intake_ledger", "update")
    return read_if_exists(spark, rows_path, f"{LEDGER_ROW_SCHEMA}, batch_id BIGINT").drop("batch_id")


def stream_dedup_expiring(spark: SparkSession, data_dir: str, hours: int = 24, out_dir: str | None = None) -> DataFrame:
    """Opt-in dedup that forgets a key ``hours`` after its event time and drops events later than that.

    An event without an event time counts from when it was received.
    """
    out_dir = out_dir or new_run_dir(spark, "stream_dedup_expiring")
    events = flatten_events(read_stream(spark, data_dir, "chat_events"))
    keyed = I.with_event_keys(events).withColumn(
        "event_at", F.coalesce(F.timestamp_seconds("event_time"), F.col("received_at"))
    )
    deduped = keyed.withWatermark("event_at", f"{hours} hours").dropDuplicatesWithinWatermark(["event_key"])
    query = (
        deduped.select("event_key", "arrival_seq", "received_at", "event_at")
        .writeStream.format("parquet")
        .option("path", f"{out_dir}/rows")
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_if_exists(spark, f"{out_dir}/rows", f"{DEDUP_SCHEMA}, event_at TIMESTAMP")
