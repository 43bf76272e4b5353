"""Chat event envelopes as landed: keep real event callbacks and flatten them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.sources.tables import read_table

EVENT_COLUMNS = [
    "arrival_seq", "received_at", "event_id", "event_time",
    "event_type", "subtype", "user", "channel", "ts", "text", "attachments",
]


def flatten_events(raw: DataFrame) -> DataFrame:
    """Keep ``event_callback`` envelopes that carry an event; flatten the event fields.

    Handshakes (``url_verification``), rate-limit notices and event-less
    envelopes are dropped.  Values are copied unchanged; redeliveries are kept.
    """
    return raw.where((F.col("type") == "event_callback") & F.col("event").isNotNull()).select(
        "arrival_seq", "received_at", "event_id", "event_time",
        F.col("event.type").alias("event_type"),
        F.col("event.subtype").alias("subtype"),
        F.col("event.user").alias("user"),
        F.col("event.channel").alias("channel"),
        F.col("event.ts").alias("ts"),
        F.col("event.text").alias("text"),
        F.col("event.attachments").alias("attachments"),
    )


def scan_chat_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_events(read_table(spark, data_dir, "chat_events"))
