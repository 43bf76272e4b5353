"""Flat-order jobs: shipment requests, page selection, delivery and tracking write-backs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators import flat as Fl
from orderflow.operators import sku as S
from orderflow.plans.orders import latest_run
from orderflow.session import new_run_dir
from orderflow.sinks.outbox import Sender, acknowledge, deliver_and_store
from orderflow.sinks.tables import write_and_reload, write_parquet
from orderflow.sources.shop import read_responses
from orderflow.sources.tables import distinct_rows, read_table

# Request names of the shipment fields in the warehouse's order-upload body.
REQUEST_FIELDS = [
    ("clientOrderNo", "order_no"), ("receiverName", "name"), ("receiverPhone", "phone"), ("zipCode", "zip"),
    ("address", "address"), ("sku", "sku"), ("qty", "qty"), ("orderAmount", "order_amount"),
    ("orderDate", "order_date"), ("itemPrice", "item_price"), ("memo", "memo"),
]


def _shipments(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    responses = read_responses(spark, data_dir)
    if run_id is not None:
        responses = responses.where(F.col("run_id") == run_id)
    dim = S.build_sku_dimension(read_table(spark, data_dir, "sku_mappings"), "workflow", "trimmed")
    return Fl.flat_shipments(Fl.flat_orders(responses), dim)


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_rows(read_table(spark, data_dir, "tracking_feed"), "tracking_feed")


def flat_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _shipments(spark, data_dir).select(*Fl.FLAT_COLUMNS)


def first_page_orders(spark: SparkSession, data_dir: str, page_size: int = 100, page: int = 0) -> DataFrame:
    return Fl.first_page_orders(_shipments(spark, data_dir), page_size, page)


def tracking_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return Fl.tracking_latest(_feed(spark, data_dir))


def tracking_updates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delivery updates for shipped flat orders, written to the shop outbox."""
    out_dir = out_dir or new_run_dir(spark, "tracking_updates")
    updates = write_and_reload(Fl.tracking_updates(_shipments(spark, data_dir), _feed(spark, data_dir)), f"{out_dir}/shop_outbox")
    return updates


def request_bodies(shipments: DataFrame) -> DataFrame:
    """One order-upload request body per flat order (nulls kept)."""
    body = F.to_json(
        F.struct(F.array(F.struct(*[F.col(src).alias(name) for name, src in REQUEST_FIELDS])).alias("orders")),
        {"ignoreNullFields": "false"},
    )
    key = F.coalesce(F.col("order_no"), F.concat(F.lit("ORDER_"), F.col("order_pos").cast("string")))
    return shipments.select("response_id", "order_pos", F.lit("warehouse").alias("target"), key.alias("message_key"), body.alias("payload"))


def flat_shipment_run(
    spark: SparkSession, data_dir: str, run_id: str | None = None, sender: Sender = acknowledge, out_dir: str | None = None
) -> DataFrame:
    """One flat run: shipment requests are serialized, sent, receipted, and shipped orders get write-backs.

    ``run_id`` defaults to the latest flat-order run.  Writes ``requests``,
    ``receipts``, ``shop_outbox`` (tracking updates) and ``report`` (uploads).  Receipts are stored in
    small batches, and a re-run with the same folder sends only what was not accepted.
    """
    out_dir = out_dir or new_run_dir(spark, "flat_run")
    responses = read_responses(spark, data_dir)
    if run_id is None:
        run_id = latest_run(responses, "flat_orders").first()["run_id"]
    shipments = write_and_reload(_shipments(spark, data_dir, run_id), f"{out_dir}/shipments")
    bodies = write_and_reload(request_bodies(shipments), f"{out_dir}/requests")
    receipts = deliver_and_store(bodies, f"{out_dir}/receipts", sender, run_id).where(F.col("run_id") == run_id)
    write_parquet(Fl.tracking_updates(shipments, _feed(spark, data_dir)), f"{out_dir}/shop_outbox")
    report = receipts.groupBy().agg(F.count_if(F.col("outcome") == "ok").alias("uploads")).select(
        F.lit(run_id).alias("run_id"), "uploads", F.format_string("uploaded %d orders", F.col("uploads")).alias("message")
    )
    write_parquet(report, f"{out_dir}/report")
    return shipments.select(*Fl.FLAT_COLUMNS)
