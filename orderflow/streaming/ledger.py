"""Streaming ledger monitor: landed snapshots -> new watched values -> notices, keys marked after sends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators import changes as C
from orderflow.session import new_run_dir
from orderflow.sinks.outbox import Sender, acknowledge, deliver
from orderflow.sinks.tables import read_if_exists, write_parquet
from orderflow.sources.ledger import ledger_named
from orderflow.sources.tables import read_table
from orderflow.streaming.common import earlier_batches, previous_state, read_stream, run_available, write_batch, write_state

SEEN_SCHEMA = "sheet_id STRING, kind STRING, row_num BIGINT, value STRING"
BASELINE_SCHEMA = "sheet_id STRING, baseline BIGINT"
CHANGE_SCHEMA = "sheet_id STRING, kind STRING, row_num BIGINT, value STRING, snapshot_id BIGINT"


#: Stored values are divided by sheet into so many parts, so that a batch reads only those of its own sheets.
SHEET_PARTS = 256


def sheet_part() -> F.Column:
    return F.pmod(F.xxhash64("sheet_id"), F.lit(SHEET_PARTS)).cast("int")


def stored_values(spark: SparkSession, path: str, schema: str, batch_id: int, parts: list[int]) -> DataFrame:
    """What batches before ``batch_id`` stored for the sheets in ``parts``."""
    rows = earlier_batches(spark, path, f"{schema}, sheet_part INT", batch_id)
    return rows.where(F.col("sheet_part").isin(parts)).drop("sheet_part")


def _batch_changes(spark: SparkSession, batch: DataFrame, out_dir: str, batch_id: int) -> DataFrame:
    """New values of this batch, given the values and sheet baselines stored by earlier batches.

    Writes this batch's seen values and the baselines of sheets it saw first.
    """
    seen_path, base_path = f"{out_dir}/seen", f"{out_dir}/baselines"
    watched = C.watched_cells(ledger_named(batch))
    firsts = watched.groupBy(*C.CHANGE_KEY).agg(F.min("snapshot_id").alias("snapshot_id"))
    parts = [row[0] for row in batch.select(sheet_part()).distinct().collect()]
    old_base = stored_values(spark, base_path, BASELINE_SCHEMA, batch_id, parts)
    new_base = batch.groupBy("sheet_id").agg(F.min("snapshot_id").alias("baseline")).join(old_base, "sheet_id", "left_anti")
    bases = old_base.unionByName(new_base)
    seen = stored_values(spark, seen_path, SEEN_SCHEMA, batch_id, parts)
    changes = (
        firsts.join(seen, C.CHANGE_KEY, "left_anti")
        .join(bases, "sheet_id")
        .where(F.col("snapshot_id") > F.col("baseline"))
        .select(*C.CHANGE_KEY, "snapshot_id")
    )
    new_seen = firsts.select(*C.CHANGE_KEY).join(seen, C.CHANGE_KEY, "left_anti")
    write_batch(new_base.withColumn("sheet_part", sheet_part()), base_path, batch_id, ["sheet_part"])
    write_batch(new_seen.withColumn("sheet_part", sheet_part()), seen_path, batch_id, ["sheet_part"])
    return changes


def stream_cell_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Each new watched value once, as snapshots land; a sheet's first snapshot is its silent baseline."""
    out_dir = out_dir or new_run_dir(spark, "stream_cell_changes")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(_batch_changes(spark, batch, out_dir, batch_id), f"{out_dir}/changes", batch_id)
        batch.unpersist()

    run_available(read_stream(spark, data_dir, "ledger_snapshots", max_files), handle, f"{out_dir}/checkpoint", "cell_changes")
    return read_if_exists(spark, f"{out_dir}/changes", CHANGE_SCHEMA + ", batch_id BIGINT").select(*C.CHANGE_KEY, "snapshot_id")


def customer_key(sheet_id: F.Column, kind: F.Column, phone: F.Column, clean_desired: F.Column) -> F.Column:
    """Send-once key of a customer notice: one per sheet, kind, phone and cleaned date."""
    return F.concat_ws("|", sheet_id, kind, phone, clean_desired)


def change_key() -> F.Column:
    return F.concat_ws(":", "kind", "sheet_id", F.col("row_num").cast("string"), "value")


def stream_monitor_notices(
    spark: SparkSession,
    data_dir: str,
    sender: Sender = acknowledge,
    out_dir: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Notices per landed snapshot through ``sender``, with receipts.

    A change stays pending (and is notified again next batch) until its staff
    notice succeeded and, when it owes a customer notice, that notice succeeded
    too.  Customer notices are sent once per (sheet, kind, phone, cleaned date):
    a key with an ``ok`` receipt is never sent again.  Keys of notices sent
    before the first start come from ``processed_keys``.
    """
    out_dir = out_dir or new_run_dir(spark, "stream_monitor")
    receipts_schema = (
        "target STRING, message_key STRING, run_id STRING, attempted_at TIMESTAMP, outcome STRING, "
        "response STRING, error STRING"
    )
    landed = read_table(spark, data_dir, "send_receipts").select(
        "target", "message_key", "run_id", "attempted_at", "outcome", "response", "error"
    )
    sent_before = read_table(spark, data_dir, "processed_keys")

    enriched_schema = (
        CHANGE_SCHEMA + ", name STRING, phone STRING, postal_code STRING, address STRING, box_count STRING, "
        "received_date STRING, desired_date STRING, width INT"
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        new = _batch_changes(spark, batch, out_dir, batch_id)
        # Receipts are only ever added, and an attempt at this batch that was cut off counts too:
        # what it sent successfully is not sent again.
        stored = read_if_exists(spark, f"{out_dir}/receipts", receipts_schema)
        receipts = landed.unionByName(stored)
        named = ledger_named(batch)
        # New changes are enriched at their own snapshot.  Changes on rows whose A..I
        # cells were all blank wait for a later snapshot of their sheet; enriched
        # changes that still owe a notice keep their row data and are retried as is.
        new_enriched = C.enrich_changes(new, named)
        latest = named.join(
            named.groupBy("sheet_id").agg(F.max("snapshot_id").alias("snapshot_id")), ["sheet_id", "snapshot_id"], "left_semi"
        )
        blank = previous_state(spark, f"{out_dir}/pending_blank", CHANGE_SCHEMA, batch_id).unionByName(
            new.join(new_enriched.select(*C.CHANGE_KEY), C.CHANGE_KEY, "left_anti")
        )
        re_enriched = C.enrich_changes(
            blank.drop("snapshot_id").join(latest.select("sheet_id", "snapshot_id").distinct(), "sheet_id"), latest
        )
        still_blank = blank.join(re_enriched.select(*C.CHANGE_KEY), C.CHANGE_KEY, "left_anti")
        enriched = new_enriched.unionByName(re_enriched).unionByName(
            previous_state(spark, f"{out_dir}/pending", enriched_schema, batch_id)
        ).persist()
        staff = C.staff_notices(enriched).select(
            F.lit("chat").alias("target"), change_key().alias("message_key"),
            F.to_json(F.struct(F.array("message").alias("messages"))).alias("payload"),
        )
        unsent = C.unsent_notices(C.notice_eligible(enriched), sent_before).withColumn(
            "customer_key", customer_key(F.col("sheet_id"), F.col("kind"), F.col("phone"), F.col("clean_desired"))
        )
        customer = C.customer_notices(unsent.drop("customer_key")).join(
            unsent.select(*C.CHANGE_KEY, "customer_key"), C.CHANGE_KEY
        )
        outbox = staff.unionByName(
            customer.select(
                F.lit("gateway").alias("target"), F.col("customer_key").alias("message_key"),
                F.to_json(F.struct("to", "from", "type", "template_id", "variables")).alias("payload"),
            )
        )
        write_parquet(deliver(outbox, sender, f"batch-{batch_id}", receipts), f"{out_dir}/receipts", mode="append")
        # Read the receipts back rather than reusing the delivery plan, which would send again.
        attempts = spark.read.schema(receipts_schema).parquet(f"{out_dir}/receipts")
        ok = landed.unionByName(attempts).where(F.col("outcome") == "ok").select("target", "message_key").distinct()
        staff_ok = ok.where(F.col("target") == "chat").select(F.col("message_key").alias("_ck"), F.lit(True).alias("_staff_ok"))
        owed = unsent.join(
            ok.where(F.col("target") == "gateway").select(F.col("message_key").alias("customer_key")), "customer_key", "left_anti"
        ).select(*C.CHANGE_KEY).withColumn("_owed", F.lit(True))
        still = (
            enriched.withColumn("_ck", change_key())
            .join(owed, C.CHANGE_KEY, "left")
            .join(staff_ok, "_ck", "left")
            .where(F.col("_staff_ok").isNull() | F.col("_owed").isNotNull())
        )
        write_state(still.drop("_ck", "_owed", "_staff_ok"), f"{out_dir}/pending", batch_id)
        write_state(still_blank, f"{out_dir}/pending_blank", batch_id)
        enriched.unpersist()
        batch.unpersist()

    run_available(read_stream(spark, data_dir, "ledger_snapshots", max_files), handle, f"{out_dir}/checkpoint", "monitor")
    return read_if_exists(spark, f"{out_dir}/receipts", receipts_schema)
