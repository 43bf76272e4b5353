"""Shipment lines of the three shipping flows in one form, and the choice of one flow per order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.text import utrim
from orderflow.operators import orders as O
from orderflow.operators.common import consecutive_numbers
from orderflow.sources.shop import with_order_ids

# Flows by priority: an order ships from the first that has lines for it.
FLOWS = ("api", "flat", "workbook")
PLACE = ("fetched_at", "response_id", "order_pos", "file_name")
GOODS = ("name", "phone", "zip_code", "address", "sku", "quantity", "memo")
LINE_BLOCK = 1 << 16


def _lines(df: DataFrame, flow: str, line: str | Column, status: str | None = None, **columns: str | Column) -> DataFrame:
    """Lines in the common form: ``columns`` give those that ``df`` has under other names."""
    def column(name: str, kind: str) -> Column:
        source = columns.get(name, name if name in df.columns else F.lit(None))
        return (F.col(source) if isinstance(source, str) else source).cast(kind).alias(name)

    kinds = ("timestamp", "bigint", "int", "string")
    return df.select(
        F.nullif(utrim("order_no"), F.lit("")).alias("order_no"), F.lit(FLOWS.index(flow)).alias("priority"),
        *[column(name, kind) for name, kind in zip(PLACE, kinds, strict=True)],
        (F.col(line) if isinstance(line, str) else line).cast("bigint").alias("line"),
        (F.col(status) if status else F.lit(None)).cast("string").alias("status"), *[column(name, "string") for name in GOODS],
    )


def api_lines(orders: DataFrame, dim: DataFrame) -> DataFrame:
    """Items of nested orders whose numbers convert, with the receiver of their order."""
    good = O.accepted(O.with_items(with_order_ids(orders)))
    receivers = O.normalize_orders(good, keep=["fetched_at", "status", "items"])
    carried = ["order_no", "fetched_at", "status", "recipient_name", "recipient_phone", "zip_code", "address1", "address2", "delivery_memo"]
    address = F.concat_ws(" ", *[F.nullif(F.col(c), F.lit("")) for c in ("address1", "address2")])
    return _lines(
        O.normalize_items(receivers, dim, keep=carried), "api", "item_pos", "status", name="recipient_name", phone="recipient_phone",
        address=address, sku="product_code", memo="delivery_memo",
    )


def flat_lines(shipments: DataFrame) -> DataFrame:
    return _lines(shipments, "flat", F.lit(1), zip_code="zip", quantity="qty")


def workbook_lines(rows: DataFrame) -> DataFrame:
    return _lines(rows, "workbook", "row_num", sku="warehouse_sku")


def shipping_places(lines: DataFrame) -> DataFrame:
    """Per order: ``place``, the latest occurrence in its first flow, and ``flow_count``, the flows that have it."""
    return lines.groupBy("order_no").agg(
        F.max(place()).alias("place"), F.size(F.collect_set("priority")).cast("bigint").alias("flow_count")
    )


def place() -> Column:
    """Where a line stands; greater for flows of higher priority, then for later occurrences."""
    return F.struct((-F.col("priority")).alias("precedence"), *PLACE)


def combined_lines(lines: DataFrame, places: DataFrame, shipped_statuses: Sequence[str]) -> DataFrame:
    """The lines that ship, numbered per order.  An order with a status other than ``shipped_statuses`` gives none."""
    chosen = places.select(F.col("order_no").alias("_order"), F.col("place").alias("_place"), "flow_count")
    here = lines.withColumn("place", place())
    mine = here.join(chosen, (F.col("order_no") == F.col("_order")) & F.col("place").eqNullSafe(F.col("_place")))
    mine = mine.where(F.col("status").isNull() | F.col("status").isin(*shipped_statuses))
    numbered = consecutive_numbers(mine, ["line"], F.floor(F.col("line") / LINE_BLOCK), 1, "line_no", ["order_no"])
    flow = F.element_at(F.array(*map(F.lit, FLOWS)), F.col("priority") + 1)
    return numbered.select("order_no", "line_no", flow.alias("flow"), "flow_count", *GOODS)
