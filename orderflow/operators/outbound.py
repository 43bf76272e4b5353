"""Warehouse outbound lines, request bodies, delivery outcomes and run reports.

Outbound lines are built from the *raw* fetched order (its own ``items`` or
``orderItems`` list), not from the canonical order: one line per item, and an
order whose list is malformed or whose price cannot be read produces no lines.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions import variant as V
from orderflow.functions.dates import format_wallclock
from orderflow.functions.text import is_blank, utrim
from orderflow.operators.common import fence, first_per_key
from orderflow.operators.orders import as_of_column, with_order_date
from orderflow.operators.sku import DEFAULT_GOODS_ID, goods_id_lookup

OUTBOUND_LIST_KEYS = ("items", "orderItems")
OUTBOUND_PRICE_KEYS = ("totalPrice", "unitPrice")
OUTBOUND_CODE_KEYS = ("productCode", "sku")
# Memo prefix the warehouse shows for orders that came from the shop.
DEFAULT_MEMO_PREFIX = "샵바이 주문 - "
LINE_COLUMNS = [
    "response_id", "order_pos", "item_pos", "company_order_id", "company_memo", "order_at", "receiver_name",
    "receiver_phone", "receiver_address", "receiver_zipcode", "receiver_memo", "price", "goods_id",
    "is_default_goods",
]
# Wire names of a line in the warehouse request body, in order.
WIRE_FIELDS = [
    ("companyOrderId", "company_order_id"), ("companyMemo", "company_memo"), ("orderAt", "order_at"),
    ("receiverName", "receiver_name"), ("receiverPhone", "receiver_phone"),
    ("receiverAddress", "receiver_address"), ("receiverZipcode", "receiver_zipcode"),
    ("receiverMemo", "receiver_memo"), ("price", "price"), ("goodsId", "goods_id"),
]


def _line_item(m: Column, i: Column) -> Column:
    """One outbound item from an element's field map (NULL for a non-object)."""
    p = V.first(m, OUTBOUND_PRICE_KEYS)
    price = V.to_int(p)
    return F.struct(
        (i + 1).cast("int").alias("item_pos"),
        m.isNotNull().alias("is_object"),
        V.first_text(m, OUTBOUND_CODE_KEYS).alias("code"),
        V.first_text(m, ("productName",)).alias("product_name"),
        F.when(p.isNull(), F.lit(0).cast("bigint")).otherwise(price).alias("price"),
        (p.isNotNull() & price.isNull()).alias("bad_price"),
    )


def full_address(a: Column, b: Column) -> Column:
    """Both parts joined by one space and trimmed; a lone part as it is."""
    return F.when((a != "") & (b != ""), utrim(F.concat_ws(" ", a, b))).otherwise(F.concat(a, b))


def with_outbound_lists(orders: DataFrame) -> DataFrame:
    """Add each order's outbound item array ``_items`` and whether the order fails as a whole (``_fails``).

    An order fails when its list is not an array, holds a non-object, or an
    item's price is neither a number nor integer text.  Fenced so later
    filters on ``_fails`` do not re-evaluate the item array.
    """
    staged = orders.withColumn("_lst", V.first(F.col("f"), OUTBOUND_LIST_KEYS))
    maps = F.transform(V.elements(F.col("_lst")["v"]), lambda x: V.fields(x))
    staged = staged.withColumn("_items", F.transform(maps, _line_item))
    fails = (F.col("_lst").isNotNull() & ~V.is_array(F.col("_lst"))) | F.exists(
        "_items", lambda s: ~s["is_object"] | s["bad_price"]
    )
    staged = staged.withColumn("_fails", F.coalesce(fails, F.lit(False))).drop("_lst")
    return fence(staged)


def has_lines() -> Column:
    """True when the order produces at least one outbound line."""
    return ~F.col("_fails") & F.coalesce(F.size("_items") > 0, F.lit(False))


def outbound_items(orders: DataFrame, as_of: str | _dt.datetime | None = None, memo_prefix: str = DEFAULT_MEMO_PREFIX) -> DataFrame:
    """One row per outbound item (before the goods-id lookup), with the order's header fields."""
    o = F.col("f")
    good = with_order_date(with_outbound_lists(orders).where(has_lines()), as_of)
    order_at = F.coalesce(format_wallclock(F.col("parsed")), format_wallclock(as_of_column(as_of)))
    header = good.select(
        "response_id", "order_pos", "run_id", "fetched_at", "_items",
        V.first_text(o, ("orderNo",)).alias("company_order_id"),
        order_at.alias("order_at"),
        V.first_text(o, ("recipientName", "customerName")).alias("receiver_name"),
        V.first_text(o, ("recipientPhone", "customerPhone")).alias("receiver_phone"),
        full_address(
            V.first_text(o, ("deliveryAddress1", "address1")), V.first_text(o, ("deliveryAddress2", "address2"))
        ).alias("receiver_address"),
        V.first_text(o, ("deliveryZipCode", "zipCode")).alias("receiver_zipcode"),
        V.first_text(o, ("deliveryMemo", "memo")).alias("receiver_memo"),
    )
    return header.select("*", F.explode("_items").alias("it")).select(
        "response_id", "order_pos", "run_id", "fetched_at", "it.item_pos", "company_order_id",
        F.concat(F.lit(memo_prefix), F.col("it.product_name")).alias("company_memo"),
        "order_at", "receiver_name", "receiver_phone", "receiver_address", "receiver_zipcode", "receiver_memo",
        F.col("it.price").alias("price"), F.col("it.code").alias("code"),
    )


def outbound_lines(
    orders: DataFrame,
    dim: DataFrame,
    as_of: str | _dt.datetime | None = None,
    memo_prefix: str = DEFAULT_MEMO_PREFIX,
    default_goods_id: int = DEFAULT_GOODS_ID,
    keep_context: bool = False,
) -> DataFrame:
    """Warehouse lines with goods ids; ``keep_context`` also keeps run_id, fetched_at and code."""
    lines = goods_id_lookup(outbound_items(orders, as_of, memo_prefix), dim, default_goods_id)
    extra = ["run_id", "fetched_at", "code"] if keep_context else []
    return lines.select(*LINE_COLUMNS, *extra)


def goods_id_table(lines: DataFrame) -> DataFrame:
    """One row per distinct outbound code with its goods id."""
    return lines.groupBy("code").agg(F.first("goods_id").alias("goods_id"), F.first("is_default_goods").alias("is_default_goods"))


def order_label(o: Column, order_pos: Column) -> Column:
    """The order number as text when truthy, else ``ORDER_<position>``."""
    return F.coalesce(V.first_text(o, ("orderNo",), default=None), F.concat(F.lit("ORDER_"), order_pos.cast("string")))


def json_payloads(lines: DataFrame, count_lines: bool = False) -> DataFrame:
    """One warehouse request body per order: its lines in item order, every field kept (nulls too).

    ``count_lines`` adds their number as ``line_count``.
    """
    wire = F.struct(*[F.col(src).alias(name) for name, src in WIRE_FIELDS])
    batches = lines.groupBy("response_id", "order_pos").agg(
        F.array_sort(F.collect_list(F.struct("item_pos", wire.alias("line")))).alias("lines"),
        F.first("company_order_id").alias("company_order_id"),
    )
    key = F.when(is_blank("company_order_id"), F.concat(F.lit("ORDER_"), F.col("order_pos").cast("string"))).otherwise(
        F.col("company_order_id")
    )
    body = F.to_json(F.transform("lines", lambda e: e["line"]), {"ignoreNullFields": "false"})
    count = [F.size("lines").cast("bigint").alias("line_count")] if count_lines else []
    return batches.select("response_id", "order_pos", key.alias("idempotency_key"), body.alias("body"), *count)


def failed_deliveries(receipts: DataFrame, target: str = "warehouse") -> DataFrame:
    """Keys of ``target`` that were tried but never accepted, with the number of attempts and what the last one gave."""
    last = F.max_by(F.struct("attempted_at", "outcome", "error"), F.struct("attempted_at", "receipt_id"))
    tried = receipts.where(F.col("target") == target).groupBy("message_key").agg(
        F.count(F.lit(1)).alias("attempts"), last.alias("last"), F.bool_or(F.col("outcome") == "ok").alias("accepted")
    )
    return tried.where(~F.col("accepted")).select(
        "message_key", "attempts", F.col("last.attempted_at").alias("last_attempt_at"),
        F.col("last.outcome").alias("last_outcome"), F.col("last.error").alias("last_error"),
    )


def accepted_orders(receipts: DataFrame) -> DataFrame:
    """Orders that the warehouse accepted: how often, and under which outbound ids."""
    outbound_id = F.try_variant_get(F.try_parse_json("response"), "$.outboundId", "string")
    return receipts.where((F.col("target") == "warehouse") & (F.col("outcome") == "ok")).groupBy(F.col("message_key").alias("order_no")).agg(
        F.count(F.lit(1)).alias("accepted_count"), F.sort_array(F.collect_set(outbound_id)).alias("outbound_ids")
    )


def latest_listing(orders: DataFrame, keys: DataFrame) -> DataFrame:
    """The latest fetched order for each ``order_no`` in ``keys``: its response_id, order_pos and status.

    An order belongs to a key if its own ``orderNo``, as text, equals it exactly.
    """
    listed = orders.select(
        V.text(V.entry(F.col("f"), "orderNo")).alias("order_no"), V.text(V.entry(F.col("f"), "orderStatusType")).alias("status"),
        "fetched_at", "response_id", "order_pos",
    )
    wanted = fence(listed).join(keys.select("order_no"), "order_no", "left_semi")
    return first_per_key(wanted, ["order_no"], ["fetched_at", "response_id", "order_pos"], last=True)


def latest_receipts(receipts: DataFrame, target: str = "warehouse") -> DataFrame:
    """Latest receipt per (run_id, message_key) of one target, by attempt time then receipt id."""
    rows = receipts.where(F.col("target") == target).select(
        "run_id", "message_key", "attempted_at", "receipt_id", "outcome"
    )
    return first_per_key(rows, ["run_id", "message_key"], ["attempted_at", "receipt_id"], last=True)


OUTCOME_OF_RECEIPT = {"ok": "success", "falsy": "failed", "error": "error"}


def order_outcomes(orders: DataFrame, receipts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per fetched order: no_items, success, failed, error or not_sent.

    Whether an order has lines is decided on the order itself (no line
    explosion or goods-id lookup); the outcome comes from the latest warehouse
    receipt of the same run whose key is the order label.
    """
    labelled = with_outbound_lists(orders).select(
        "response_id", "order_pos", "run_id", *keep,
        order_label(F.col("f"), F.col("order_pos")).alias("order_label"),
        has_lines().alias("_has_lines"),
    )
    latest = latest_receipts(receipts).select(
        "run_id", F.col("message_key").alias("order_label"), F.col("outcome").alias("_receipt")
    )
    mapping = F.create_map(*[x for kv in OUTCOME_OF_RECEIPT.items() for x in map(F.lit, kv)])
    joined = labelled.join(latest, ["run_id", "order_label"], "left")
    outcome = (
        F.when(~F.col("_has_lines"), F.lit("no_items"))
        .when(F.col("_receipt").isNull(), F.lit("not_sent"))
        .otherwise(F.coalesce(F.element_at(mapping, F.col("_receipt")), F.lit("error")))
    )
    return joined.select("response_id", "order_pos", "run_id", "order_label", outcome.alias("outcome"), *keep)


def run_summary(runs: DataFrame, outcomes: DataFrame, **also: Column) -> DataFrame:
    """Per fetch run: orders fetched, normalized, succeeded and failed; status ``completed``.

    ``outcomes`` carries ``reject_reason`` (NULL for orders that normalized).  ``also`` names further
    aggregates over a run's outcomes, taken in the same pass; they are NULL for a run without orders.
    """
    counts = outcomes.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("fetched"),
        F.count_if(F.col("reject_reason").isNull()).alias("normalized"),
        F.count_if(F.col("outcome") == "success").alias("succeeded"),
        F.count_if(F.col("outcome") != "success").alias("failed"),
        *[total.alias(name) for name, total in also.items()],
    )
    out = runs.join(counts, "run_id", "left")
    return out.select(
        "run_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("fetched", "normalized", "succeeded", "failed")],
        F.lit("completed").alias("status"),
        *also,
    )


def error_sample(outcomes: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` non-successful orders per run in fetch order.

    ``row_number() <= n`` lets Spark insert a per-partition group limit before
    the shuffle, so a huge run sends at most ``n`` rows per map task.
    """
    w = Window.partitionBy("run_id").orderBy("response_id", "order_pos")
    ranked = outcomes.where(F.col("outcome") != "success").withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= n).select(
        "run_id", F.col("rank").cast("int"), "response_id", "order_pos", "order_label", "outcome"
    )


def unmapped_sku_report(lines_with_context: DataFrame) -> DataFrame:
    """Codes shipped under the default goods id: line and order counts, first and last fetch time."""
    rows = lines_with_context.where(F.col("is_default_goods"))
    return rows.groupBy("code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("response_id", "order_pos").alias("orders"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def duplicate_shipments(receipts: DataFrame) -> DataFrame:
    """Orders the warehouse accepted more than once."""
    ok = receipts.where((F.col("target") == "warehouse") & (F.col("outcome") == "ok"))
    return ok.groupBy("message_key").agg(
        F.count(F.lit(1)).alias("ok_count"),
        F.count_distinct("run_id").alias("runs"),
        F.min("attempted_at").alias("first_ok_at"),
        F.max("attempted_at").alias("last_ok_at"),
    ).where(F.col("ok_count") >= 2)
