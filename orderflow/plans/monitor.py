"""Ledger monitor jobs: snapshots -> changed cells -> staff and customer notices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators import changes as C
from orderflow.operators.history import ledger_versions
from orderflow.session import new_run_dir
from orderflow.sinks.tables import write_and_reload, write_parquet
from orderflow.sources.ledger import ledger_named as _named
from orderflow.sources.ledger import read_ledger
from orderflow.sources.tables import read_table

NOTICE_COLUMNS = ["sheet_id", "kind", "row_num", "value", "snapshot_id", "name", "phone", "clean_desired"]


def ledger_named(spark: SparkSession, data_dir: str) -> DataFrame:
    return _named(read_ledger(spark, data_dir))


def watched_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.watched_cells(_named(read_ledger(spark, data_dir)))


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    ledger = read_ledger(spark, data_dir)
    return C.changed_cells(C.watched_cells(_named(ledger)), ledger)


def changed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return _changes(spark, data_dir)


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.enrich_changes(_changes(spark, data_dir), _named(read_ledger(spark, data_dir)))


def enrich_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _enriched(spark, data_dir)


def staff_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.staff_notices(_enriched(spark, data_dir))


def notice_eligible(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.notice_eligible(_enriched(spark, data_dir)).select(*NOTICE_COLUMNS)


def _unsent(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = read_table(spark, data_dir, "processed_keys")
    return C.unsent_notices(C.notice_eligible(_enriched(spark, data_dir)), keys)


def unsent_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    return _unsent(spark, data_dir).select(*NOTICE_COLUMNS)


def customer_notices(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return C.customer_notices(_unsent(spark, data_dir), **params)


def merge_change_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.merge_change_feeds(_changes(spark, data_dir))


def clean_desired_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.clean_desired_dates(_named(read_ledger(spark, data_dir)))


def ledger_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.ledger_turnaround(_named(read_ledger(spark, data_dir)))


def monitor_notices(spark: SparkSession, data_dir: str, out_dir: str | None = None, **notice_params) -> DataFrame:
    """All notices of the ledger history, written to the chat and gateway outboxes with processed keys.

    Writes under ``out_dir``: ``notices``, ``chat_outbox`` (staff texts),
    ``gateway_outbox`` (customer payloads), and ``keys`` (processed cell keys
    ``sheet:row:value`` per kind and sent customer keys ``phone|date as written``).
    """
    out_dir = out_dir or new_run_dir(spark, "monitor")
    ledger = read_ledger(spark, data_dir)
    named = _named(ledger)
    changes = C.reported_changes(C.changed_cells(C.watched_cells(named), ledger), named)
    notices = write_and_reload(C.monitor_notices(changes, named), f"{out_dir}/notices")
    staff = notices.where(F.col("audience") == "staff").join(
        named.select("sheet_id", "snapshot_id", "row_num", "address"), ["sheet_id", "snapshot_id", "row_num"], "left"
    ).withColumn("width", F.when(F.col("short_row"), F.lit(0)).otherwise(F.lit(9)))
    chat = C.staff_notices(staff).select(
        F.lit("chat").alias("target"),
        F.concat_ws(":", "kind", "sheet_id", F.col("row_num").cast("string"), "value").alias("message_key"),
        F.to_json(F.struct(F.array(F.col("message")).alias("messages"))).alias("payload"),
    )
    write_parquet(chat, f"{out_dir}/chat_outbox")
    customers = notices.where(F.col("audience") == "customer").withColumnRenamed("desired_date", "clean_desired")
    gateway = C.customer_notices(customers, **notice_params)
    write_parquet(
        gateway.select(
            F.lit("gateway").alias("target"),
            F.concat_ws(":", "kind", "sheet_id", F.col("row_num").cast("string"), "value").alias("message_key"),
            F.to_json(F.struct(F.array(F.struct("to", "from", "type", F.struct(
                F.col("profile_id").alias("pfId"), F.col("template_id").alias("templateId"), "variables"
            ).alias("kakaoOptions"))).alias("messages"))).alias("payload"),
        ),
        f"{out_dir}/gateway_outbox",
    )
    keys = notices.select(
        F.when(F.col("audience") == "staff", F.concat(F.lower("kind"), F.lit("_cell")))
        .otherwise(F.concat(F.lower("kind"), F.lit("_notice"))).alias("kind"),
        F.when(
            F.col("audience") == "staff",
            F.concat_ws(":", "sheet_id", F.col("row_num").cast("string"), "value"),
        ).otherwise(C.notice_key(F.col("phone"), F.col("written_date"))).alias("key"),
        F.current_timestamp().alias("recorded_at"),
    )
    write_parquet(keys, f"{out_dir}/keys", mode="append")
    return notices.select(
        "sheet_id", "snapshot_id", "kind", "row_num", "value", "audience", "short_row", "name", "phone", "desired_date"
    )


def pickup_backlog(spark: SparkSession, data_dir: str, min_weeks: int = 2) -> DataFrame:
    from orderflow.operators.reports import pickup_backlog as _backlog

    return _backlog(_named(read_ledger(spark, data_dir)), min_weeks)


def ledger_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the ledger's row versions, from which ``operators.history`` gives back any snapshot, and return them."""
    out_dir = out_dir or new_run_dir(spark, "ledger_history")
    return write_and_reload(ledger_versions(read_ledger(spark, data_dir)), f"{out_dir}/ledger_history")
