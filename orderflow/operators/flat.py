"""Flat shop orders -> eleven-field shipment requests, page selection and tracking write-backs.

The flat-order workflow follows JavaScript truthiness: missing, null, '', 0
and false are falsy, while empty arrays and objects count as values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions import variant as V
from orderflow.functions.text import nonblank, utrim
from orderflow.operators.common import first_per_key
from orderflow.sources.shop import FLAT_ENVELOPE, orders_variant

SKU_KEYS = ("optionCode", "productManagementCd", "optionManagementCd")
# Fixed values of the shop's delivery-update request.
TRACKING_CARRIER = "CJ"
TRACKING_STATUS = "DELIVERY_PREPARE"


def _first(m: Column, keys, default: str | None = None) -> Column:
    return V.first_text(m, keys, default=default, js=True)


def _number(o: Column, keys, default: float) -> Column:
    return F.coalesce(V.to_double(V.first(o, keys, js=True)), F.lit(default))


def flat_orders(responses: DataFrame) -> DataFrame:
    """Flat orders of successful ``flat_orders`` responses: the array under ``data``, else ``orders``."""
    return orders_variant(responses, "flat_orders", **FLAT_ENVELOPE)


def flat_listings(orders: DataFrame) -> DataFrame:
    """Order number and fetch time of every flat order."""
    return orders.select(_first(F.col("f"), ("orderNo",)).alias("order_no"), "fetched_at")


def flat_shipments(orders: DataFrame, dim: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One shipment request per flat order, SKU remapped through the trimmed workflow dimension.

    ``keep`` names columns of ``orders`` to carry along.
    """
    o = F.col("f")
    a = V.entry(o, "receiverAddress")
    b = V.entry(o, "receiverDetailAddress")
    address = F.concat_ws(
        " ",
        F.when(V.truthy(a, js=True), V.text(a)),
        F.when(V.truthy(b, js=True), V.text(b)),
    )
    staged = orders.select(
        "response_id", "run_id", "order_pos",
        _first(o, ("orderNo",)).alias("order_no"),
        _first(o, ("receiverName", "ordererName")).alias("name"),
        _first(o, ("receiverContact1", "receiverPhone", "ordererContact1")).alias("phone"),
        _first(o, ("receiverZipCode", "zipCode")).alias("zip"),
        address.alias("address"),
        utrim(_first(o, SKU_KEYS, "")).alias("_sku"),
        _number(o, ("orderCnt", "quantity"), 1.0).alias("_qty"),
        _number(o, ("lastPayAmt", "totalPrice"), 0.0).alias("order_amount"),
        F.substr(_first(o, ("paidYmdt", "paidAt", "registerYmdt"), ""), F.lit(1), F.lit(10)).alias("order_date"),
        _first(o, ("deliveryMemo", "orderMemo"), "").alias("memo"),
        *keep,
    )
    d = dim.where(F.col("target_sku") != "").select(F.col("source_sku").alias("_key"), F.col("target_sku").alias("_target"))
    joined = staged.join(d, (F.col("_sku") == F.col("_key")) & (F.col("_sku") != ""), "left")
    qty = F.col("_qty")
    item_price = F.when(qty > 0, F.floor(F.col("order_amount") / qty + 0.5)).otherwise(F.col("order_amount"))
    return joined.select(
        "response_id", "run_id", "order_pos", "order_no", "name", "phone", "zip", "address",
        F.coalesce(F.col("_target"), F.col("_sku")).alias("sku"),
        qty.cast("bigint").alias("qty"), "order_amount", "order_date",
        item_price.cast("bigint").alias("item_price"), "memo", *keep,
    )


FLAT_COLUMNS = [
    "response_id", "order_pos", "order_no", "name", "phone", "zip", "address", "sku", "qty", "order_amount",
    "order_date", "item_price", "memo",
]


def first_page_orders(shipments: DataFrame, page_size: int = 100, page: int = 0) -> DataFrame:
    """Positions ``page*page_size+1 .. (page+1)*page_size`` of each run's flat orders in arrival order."""
    w = Window.partitionBy("run_id").orderBy("response_id", "order_pos")
    ranked = shipments.withColumn("position", F.row_number().over(w))
    lo, hi = page * page_size + 1, (page + 1) * page_size
    return ranked.where(F.col("position").between(lo, hi)).select(
        "run_id", F.col("position").cast("int"), "response_id", "order_pos", "order_no"
    )


def latest_tracking_numbers(feed: DataFrame) -> DataFrame:
    """Per client order: the tracking number of its latest feed row that has one."""
    rows = feed.where(nonblank("tracking_no")).select("client_order_no", "updated_at", "update_id", "tracking_no", "carrier")
    return first_per_key(rows, ["client_order_no"], ["updated_at", "update_id"], last=True)


def tracking_updates(shipments: DataFrame, feed: DataFrame) -> DataFrame:
    """A delivery update for every shipped flat order that has a tracking number."""
    orders = shipments.where(F.col("order_no").isNotNull()).select("order_no").distinct()
    numbers = latest_tracking_numbers(feed).select(F.col("client_order_no").alias("order_no"), "tracking_no")
    return orders.join(numbers, "order_no").select(
        "order_no", "tracking_no", F.lit(TRACKING_CARRIER).alias("delivery_company"), F.lit(TRACKING_STATUS).alias("status")
    )


def tracking_latest(feed: DataFrame, updates: Column | None = None) -> DataFrame:
    """Current warehouse state per order: latest status, latest known tracking number, update count.

    ``updates`` counts an order's distinct updates; a stream needs another expression for it than a table.
    """
    updates = F.count_distinct("update_id") if updates is None else updates
    order = F.struct("updated_at", "update_id")
    return feed.groupBy("client_order_no").agg(
        F.max_by(F.struct("outbound_id", "status", "updated_at"), order).alias("last"),
        F.max_by(F.struct("tracking_no", "carrier"), F.when(nonblank("tracking_no"), order)).alias("known"),
        updates.alias("updates"),
    ).select("client_order_no", "last.*", "known.*", "updates")


def outbound_status(receipts: DataFrame, feed: DataFrame) -> DataFrame:
    """Current status of every outbound id a successful warehouse send returned."""
    ok = receipts.where((F.col("target") == "warehouse") & (F.col("outcome") == "ok"))
    ids = ok.select(
        F.try_variant_get(F.try_parse_json("response"), "$.outboundId", "string").alias("outbound_id")
    ).where(F.col("outbound_id").isNotNull()).distinct()
    latest = first_per_key(
        feed.select("outbound_id", "updated_at", "update_id", "status", "tracking_no"),
        ["outbound_id"], ["updated_at", "update_id"], last=True,
    )
    return ids.join(latest, "outbound_id", "left").select("outbound_id", "status", "tracking_no", "updated_at")
