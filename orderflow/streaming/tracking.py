"""Streaming tracking merge: feed updates as they land -> per-order current state.

Spark's state store keeps every order's current state, so a micro-batch merges its
updates into the orders that it names and touches no others.  The orders that a batch
changed are added to the table ``state`` as they stand after it; the last row of an
order is its current one.  A replayed batch replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators.common import first_per_key
from orderflow.operators.flat import tracking_latest
from orderflow.session import new_run_dir
from orderflow.sinks.tables import read_if_exists
from orderflow.streaming.common import ROCKSDB_PROVIDER, read_stream, run_available, write_batch

STATE_SCHEMA = (
    "client_order_no STRING, outbound_id STRING, status STRING, updated_at TIMESTAMP, tracking_no STRING, carrier STRING, updates BIGINT"
)


def current_state(spark: SparkSession, path: str) -> DataFrame:
    """The current state of every order in the table that the stream keeps at ``path``."""
    rows = read_if_exists(spark, path, f"{STATE_SCHEMA}, batch_id BIGINT")
    return first_per_key(rows, ["client_order_no"], ["batch_id"], last=True).drop("batch_id")


def stream_tracking_merge(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Merge the tracking feed, read as a stream, into the current state of each order; restarts repeat nothing."""
    out_dir = out_dir or new_run_dir(spark, "stream_tracking")
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    distinct = F.size(F.collect_set("update_id")).cast("bigint")  # an order has a few updates, delivered twice at times
    merged = tracking_latest(read_stream(spark, data_dir, "tracking_feed", max_files), distinct)
    run_available(
        merged, lambda batch, batch_id: write_batch(batch, f"{out_dir}/state", batch_id), f"{out_dir}/checkpoint", "tracking_merge", "update"
    )
    return current_state(spark, f"{out_dir}/state")
