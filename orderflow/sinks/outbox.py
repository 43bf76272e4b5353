"""Outbox delivery: send each payload through a caller-supplied sender and keep a receipt per attempt.

The outside systems (warehouse, chat, messaging gateway, shop) are reached only
through a sender function given by the caller.  Delivery runs inside executor
tasks (``mapInPandas``), one failure never stops the rest, and every attempt
gets a receipt row: ``ok`` for a truthy response, ``falsy`` for a falsy one and
``error`` for an exception.  Payloads whose key already has an ``ok`` receipt
are not sent again, so re-running a delivery sends nothing twice.

The sender gets the message key with each payload.  It should pass it on as the
receiver's idempotency key: if a machine is lost while it sends, Spark repeats
its task, and the receipts of the batch in work are not stored yet.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import sys
import uuid

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.sinks.tables import read_if_exists, write_and_reload, write_parquet

#: Messages sent before their receipts are stored.
BATCH_MESSAGES = 10_000

RECEIPT_SCHEMA = (
    "target STRING, message_key STRING, run_id STRING, attempted_at TIMESTAMP, outcome STRING, "
    "response STRING, error STRING"
)

Sender = Callable[[str, str, str], object]

# Task-side code here is shipped by value, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def acknowledge(target: str, key: str, payload: str) -> object:
    """Dry-run sender: accepts every payload without contacting anything."""
    return {"result": True, "dry_run": True}


def _attempts(sender: Sender, run_id: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for target, key, payload in zip(batch["target"], batch["message_key"], batch["payload"]):
                started = pd.Timestamp.now(tz="UTC")
                try:
                    response = sender(target, key, payload)
                    outcome = "ok" if response else "falsy"
                    text = json.dumps(response, ensure_ascii=False, default=str) if response is not None else None
                    rows.append((target, key, run_id, started, outcome, text, None))
                except Exception as exc:  # one failed send must not stop the others
                    rows.append((target, key, run_id, started, "error", None, f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(
                rows, columns=["target", "message_key", "run_id", "attempted_at", "outcome", "response", "error"]
            )

    return run


def pending(outbox: DataFrame, receipts: DataFrame | None) -> DataFrame:
    """Outbox rows whose (target, key) has no ``ok`` receipt yet."""
    if receipts is None:
        return outbox
    done = receipts.where(F.col("outcome") == "ok").select("target", "message_key").distinct()
    return outbox.join(done, ["target", "message_key"], "left_anti")


def deliver(outbox: DataFrame, sender: Sender = acknowledge, run_id: str = "run", receipts: DataFrame | None = None) -> DataFrame:
    """Send pending payloads (columns target, message_key, payload) and return one receipt per attempt.

    The result is lazy; persist it (write the receipts) before anything reads it
    twice, or a recomputation would send again.
    """
    todo = pending(outbox.select("target", "message_key", "payload"), receipts)
    return todo.mapInPandas(_attempts(sender, run_id), RECEIPT_SCHEMA)


def deliver_and_store(
    outbox: DataFrame,
    path: str,
    sender: Sender = acknowledge,
    run_id: str = "run",
    receipts: DataFrame | None = None,
    batch_messages: int = BATCH_MESSAGES,
) -> DataFrame:
    """Send pending payloads and append their receipts to the table at ``path``; returns the whole table.

    Messages go out in batches of about ``batch_messages``, each with its receipts stored before the
    next one starts.  Keys are not sent again if they have an ``ok`` receipt in ``receipts``, or one of the same run at ``path``.
    """
    spark = outbox.sparkSession
    own = read_if_exists(spark, path, RECEIPT_SCHEMA).where(F.col("run_id") == run_id)
    todo = pending(pending(outbox.select("target", "message_key", "payload"), receipts), own)
    folder = f"{path}_outbox/{uuid.uuid4().hex[:12]}"
    todo = write_and_reload(todo, f"{folder}/pending")
    batches = -(-todo.count() // batch_messages)
    if batches > 1:
        number = F.pmod(F.xxhash64("target", "message_key"), F.lit(batches)).cast("int")
        todo = write_and_reload(todo.withColumn("batch", number), f"{folder}/batches", partition_by=["batch"])
    for batch in range(batches):
        part = todo.where(F.col("batch") == batch) if batches > 1 else todo
        write_parquet(deliver(part, sender, run_id), path, mode="append")
    return read_if_exists(spark, path, RECEIPT_SCHEMA)
