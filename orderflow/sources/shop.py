"""Shop API responses as landed: one row per call, the raw body as text.

Bodies are parsed once into a VARIANT.  Bad JSON parses to NULL instead of
failing the job, and HTML error pages are excluded by their HTTP status.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions import variant as V
from orderflow.operators.common import fence
from orderflow.sources.tables import deal_out, read_table

# How responses with flat orders hold their list: under one of two keys, never as the body itself.
FLAT_ENVELOPE = {"list_keys": ("data", "orders"), "self_as_order": False, "self_as_list": False}
#: A response is one page of orders, up to about 100 KB of JSON.
RESPONSES_PER_TASK = 500
ORDER_NO_KEYS = ("orderNo", "order_no", "orderNumber", "id")


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return deal_out(read_table(spark, data_dir, "shop_responses"), RESPONSES_PER_TASK)


def order_list(
    body: F.Column, list_keys: Sequence[str] = ("orders", "data"), self_as_order: bool = True, parsed: bool = False,
    self_as_list: bool = True,
) -> F.Column:
    """The order list inside a response envelope, as ``array<variant>``.

    With ``self_as_list`` a top-level array is the list.  An object yields the first of ``list_keys``
    holding an array (an empty one means zero orders); otherwise, with
    ``self_as_order``, the object itself is the one order.  Scalars and bad JSON
    give NULL.
    """
    v = body if parsed else F.try_parse_json(body)
    picks = ([V.elements(v)] if self_as_list else []) + [F.try_variant_get(v, f"$.{key}", "array<variant>") for key in list_keys]
    if self_as_order:
        picks.append(F.when(V.is_object(v), F.array(v)))
    return F.coalesce(*picks)


def orders_variant(
    responses: DataFrame,
    endpoint: str = "orders",
    list_keys: Sequence[str] = ("orders", "data"),
    self_as_order: bool = True,
    self_as_list: bool = True,
) -> DataFrame:
    """One row per object order of successful responses: ids, position, the order as VARIANT
    and its field map ``f`` (see ``orderflow.functions.variant``)."""
    ok = responses.where((F.col("endpoint") == endpoint) & (F.col("http_status") == 200))
    # Parse each body once; the envelope branches below all read the parsed value.
    parsed = fence(ok.select("response_id", "run_id", "fetched_at", F.try_parse_json("body").alias("_v")))
    exploded = parsed.select(
        "response_id", "run_id", "fetched_at",
        F.posexplode(order_list(F.col("_v"), list_keys, self_as_order, True, self_as_list)).alias("_pos", "order"),
    )
    return exploded.where(V.is_object(F.col("order"))).select(
        "response_id", "run_id", "fetched_at", (F.col("_pos") + 1).cast("int").alias("order_pos"), "order",
        V.fields(F.col("order")).alias("f"),
    )


def staged_orders(staged: DataFrame) -> DataFrame:
    """Staged raw orders (``order_json``) in the form that :func:`orders_variant` gives."""
    parsed = fence(staged.select("response_id", "run_id", "fetched_at", "order_pos", F.try_parse_json("order_json").alias("order")))
    return parsed.withColumn("f", V.fields(F.col("order")))


def with_order_ids(orders: DataFrame) -> DataFrame:
    f = F.col("f")
    return orders.withColumn("order_no", V.first_text(f, ORDER_NO_KEYS, default=None)).withColumn(
        "status", V.text(V.entry(f, "orderStatusType"))
    )


def unwrap_order_responses(responses: DataFrame) -> DataFrame:
    """One row per order in any envelope shape, with its number, status and JSON text."""
    return with_order_ids(orders_variant(responses)).select(
        "response_id", "run_id", "fetched_at", "order_pos", "order_no", "status",
        F.to_json("order").alias("order_json"),
    )


def empty_responses(responses: DataFrame, endpoint: str = "orders") -> DataFrame:
    """Successful responses that yield no order (empty lists, scalars, bad JSON)."""
    ok = responses.where((F.col("endpoint") == endpoint) & (F.col("http_status") == 200))
    objects = F.filter(order_list(F.col("body")), lambda x: V.is_object(x))
    counted = ok.select("response_id", "run_id", F.when(objects.isNull(), 0).otherwise(F.size(objects)).alias("orders"))
    return counted.where(F.col("orders") == 0)
