"""Raw shop orders -> canonical orders, items, totals, validation and quarantine.

Orders arrive under several alias spellings per field.  Each canonical field
takes the first *truthy* alias of its chain (see ``orderflow.functions.variant``).
Item rules run as higher-order functions over each order's own item array, so
per-order results (quarantine, totals, validation) need no shuffle.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions import variant as V
from orderflow.operators.common import fence
from orderflow.functions.dates import canonical_wallclock_text, format_wallclock, parse_canonical, seoul_wallclock

# Alias chains of the canonical order, tried left to right.
ITEM_LIST_KEYS = ("items", "orderItems", "order_items", "products", "orderProducts")
ORDER_DATE_KEYS = ("orderDate", "order_date", "createdAt", "created_at")
HEADER_CHAINS = {
    "order_no": ("orderNo", "order_no", "orderNumber", "id"),
    "customer_name": ("customerName", "customer_name", "buyerName", "buyer_name"),
    "customer_phone": ("customerPhone", "customer_phone", "buyerPhone", "buyer_phone"),
    "customer_email": ("customerEmail", "customer_email", "buyerEmail", "buyer_email"),
    "recipient_name": ("recipientName", "recipient_name", "receiverName", "receiver_name", "customerName"),
    "recipient_phone": ("recipientPhone", "recipient_phone", "receiverPhone", "receiver_phone", "customerPhone"),
    "zip_code": ("deliveryZipCode", "delivery_zip_code", "zipCode", "zip_code", "postCode"),
    "address1": ("deliveryAddress1", "delivery_address1", "address1", "baseAddress"),
    "address2": ("deliveryAddress2", "delivery_address2", "address2", "detailAddress"),
    "delivery_memo": ("deliveryMemo", "delivery_memo", "shippingMemo"),
    "memo": ("memo", "orderMemo", "customerMemo", "remarks"),
}
SHIPPING_TYPE_KEYS = ("shippingType", "delivery_type")
SHIPPING_METHOD_KEYS = ("shippingMethod", "shipping_method", "deliveryMethod", "deliveryType")
DEFAULT_SHIPPING_METHOD = "STANDARD"
# Lower-cased shipping-type words that make an order urgent.
URGENT_WORDS = ("급송", "특급", "express")
ITEM_CODE_KEYS = ("productCode", "product_code", "sku", "itemCode", "optionCode")
ITEM_NAME_KEYS = ("productName", "product_name", "itemName", "name")
ITEM_OPTION_KEYS = ("optionName", "option_name", "optionText")
ITEM_SIZE_KEYS = ("size", "dimensions")
UNIT_PRICE_KEYS = ("unitPrice", "unit_price")
TOTAL_PRICE_KEYS = ("totalPrice", "total_price")
# Money is summed through this exact type so totals do not depend on item order.
MONEY = "decimal(38,6)"


def as_of_column(as_of: str | _dt.datetime | None, fetched_at: str = "fetched_at") -> Column:
    """The processing wall clock: ``as_of`` when given, else the Seoul time the response was fetched."""
    if as_of is None:
        return seoul_wallclock(fetched_at)
    text = as_of if isinstance(as_of, str) else as_of.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(text).cast("timestamp_ntz")


def with_order_date(orders: DataFrame, as_of: str | _dt.datetime | None = None) -> DataFrame:
    """Add ``raw_date``, ``parsed`` and ``formatted`` for each order's date chain.

    Only JSON strings are parsed; epoch numbers and free text stay unparsed and
    keep their text.  A missing date formats as ``as_of``.  The steps are staged
    in separate projections so each alias expression is evaluated once.
    """
    staged = orders.withColumn("_date_e", V.first(F.col("f"), ORDER_DATE_KEYS)).withColumn(
        "raw_date", V.text(F.col("_date_e"))
    ).withColumn("_date_canon", F.when(V.is_string(F.col("_date_e")), canonical_wallclock_text(F.col("raw_date"))))
    parsed = staged.withColumn("parsed", parse_canonical(F.col("_date_canon")))
    formatted = (
        F.when(F.col("_date_e").isNull(), format_wallclock(as_of_column(as_of)))
        .when(F.col("parsed").isNotNull(), format_wallclock(F.col("parsed")))
        .otherwise(F.col("raw_date"))
    )
    return parsed.withColumn("formatted", formatted).drop("_date_e", "_date_canon")


def order_timestamp(orders: DataFrame, as_of: str | _dt.datetime | None = None) -> DataFrame:
    return with_order_date(orders, as_of).select("response_id", "order_pos", "raw_date", "parsed", "formatted")


def _item_entries(m: Column, i: Column) -> Column:
    """Stage 1 of an item: resolve every alias chain to its entry once."""
    q = V.entry(m, "quantity")
    qty = V.entry(m, "qty")
    return F.struct(
        (i + 1).cast("int").alias("item_pos"),
        m.isNotNull().alias("is_object"),
        V.first_text(m, ITEM_CODE_KEYS).alias("original_code"),
        V.first_text(m, ITEM_NAME_KEYS).alias("product_name"),
        V.first_text(m, ITEM_OPTION_KEYS).alias("option_name"),
        V.first_text(m, ITEM_SIZE_KEYS).alias("size"),
        # An absent quantity gives 1 without looking at qty; a falsy one falls back to qty, then 1.
        F.when(V.truthy(q), q).when(q.isNotNull() & V.truthy(qty), qty).alias("q"),
        V.first(m, UNIT_PRICE_KEYS).alias("u"),
        V.first(m, TOTAL_PRICE_KEYS).alias("tp"),
        V.first(m, ("weight",)).alias("w"),
    )


def _item_numbers(r: Column) -> Column:
    """Stage 2: convert the numeric entries (NULL where a present value does not convert)."""
    return F.struct(
        r["item_pos"].alias("item_pos"), r["is_object"].alias("is_object"),
        r["original_code"].alias("original_code"), r["product_name"].alias("product_name"),
        r["option_name"].alias("option_name"), r["size"].alias("size"),
        r["q"].isNotNull().alias("q_present"), V.to_int(r["q"]).alias("q"),
        r["u"].isNotNull().alias("u_present"), V.to_double(r["u"]).alias("u"),
        r["tp"].isNotNull().alias("tp_present"), V.to_double(r["tp"]).alias("tp"),
        r["w"].isNotNull().alias("w_present"), V.to_double(r["w"]).alias("w"),
    )


def _item_final(n: Column) -> Column:
    """Stage 3: defaults, the computed total and the first conversion failure."""
    quantity = F.when(n["q_present"], n["q"]).otherwise(F.lit(1).cast("bigint"))
    unit = F.coalesce(n["u"], F.lit(0.0))
    total = F.coalesce(n["tp"], F.lit(0.0))
    reason = (
        F.when(n["q_present"] & n["q"].isNull(), F.lit("quantity is not an integer"))
        .when(n["u_present"] & n["u"].isNull(), F.lit("unit price is not a number"))
        .when(n["tp_present"] & n["tp"].isNull(), F.lit("total price is not a number"))
        .when(n["w_present"] & n["w"].isNull(), F.lit("weight is not a number"))
    )
    return F.struct(
        n["item_pos"].alias("item_pos"),
        n["is_object"].alias("is_object"),
        n["original_code"].alias("original_code"),
        n["product_name"].alias("product_name"),
        n["option_name"].alias("option_name"),
        quantity.alias("quantity"),
        unit.alias("unit_price"),
        F.when((total == 0) & (unit > 0), unit * quantity.cast("double")).otherwise(total).alias("total_price"),
        F.coalesce(n["w"], F.lit(0.0)).alias("weight"),
        n["size"].alias("size"),
        reason.alias("reject_reason"),
    )


ITEM_TYPE = (
    "array<struct<item_pos:int,is_object:boolean,original_code:string,product_name:string,option_name:string,"
    "quantity:bigint,unit_price:double,total_price:double,weight:double,size:string,reject_reason:string>>"
)


def item_fields(lst: Column) -> Column:
    """Field maps of a list's elements (NULL entries for non-objects), positions kept."""
    return F.transform(lst, lambda x: V.fields(x))


def canonical_items(f: Column) -> Column:
    """The order's canonical items (object entries only, positions kept) as an array of structs."""
    maps = item_fields(V.as_list(V.first(f, ITEM_LIST_KEYS)))
    # Three chained transforms act as let-bindings: each stage reads the previous one's fields.
    items = F.transform(F.transform(F.transform(maps, _item_entries), _item_numbers), _item_final)
    return F.coalesce(F.filter(items, lambda s: s["is_object"]), F.array().cast(ITEM_TYPE))


def shipping_type(f: Column) -> Column:
    return V.first(f, SHIPPING_TYPE_KEYS)


def with_items(orders: DataFrame) -> DataFrame:
    """Add the canonical item array and the order's rejection reason (NULL when it converts cleanly)."""
    st = shipping_type(F.col("f"))
    withi = orders.withColumn("items", canonical_items(F.col("f")))
    first_bad = F.get(F.filter("items", lambda s: s["reject_reason"].isNotNull()), 0)
    reason = F.when(
        first_bad.isNotNull(),
        F.concat(F.lit("item "), first_bad["item_pos"].cast("string"), F.lit(": "), first_bad["reject_reason"]),
    ).when(st.isNotNull() & ~V.is_string(st), F.lit("shipping type is not text"))
    return fence(withi.withColumn("reject_reason", reason))


def quarantine_orders(orders_with_items: DataFrame) -> DataFrame:
    """Orders whose item numbers (or shipping type) cannot be converted, with the first failure."""
    o = F.col("f")
    return orders_with_items.where(F.col("reject_reason").isNotNull()).select(
        "response_id", "order_pos",
        V.first_text(o, HEADER_CHAINS["order_no"], default=None).alias("order_no"),
        F.col("reject_reason").alias("reason"),
    )


def accepted(orders_with_items: DataFrame) -> DataFrame:
    return orders_with_items.where(F.col("reject_reason").isNull())


def items_total(items: Column) -> Column:
    """Sum of item totals through an exact decimal, 0 for no items."""
    zero = F.lit(0).cast(MONEY)
    return F.aggregate(items, zero, lambda acc, s: (acc + s["total_price"].cast(MONEY)).cast(MONEY)).cast("double")


def normalize_orders(good: DataFrame, as_of: str | _dt.datetime | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Canonical order header, customer and delivery fields, urgency, method, item count and total.

    ``keep`` names columns of ``good``, such as its run, to carry along.
    """
    o = F.col("f")
    good = with_order_date(good, as_of)
    formatted = F.col("formatted")
    st_text = F.lower(F.coalesce(V.text(shipping_type(o)), F.lit("")))
    urgent = F.lit(False)
    for word in URGENT_WORDS:
        urgent = urgent | F.contains(st_text, F.lit(word))
    fields = {name: V.first_text(o, chain).alias(name) for name, chain in HEADER_CHAINS.items()}
    return good.select(
        "response_id", "order_pos",
        fields["order_no"],
        formatted.alias("order_date"),
        fields["customer_name"], fields["customer_phone"], fields["customer_email"],
        fields["recipient_name"], fields["recipient_phone"], fields["zip_code"],
        fields["address1"], fields["address2"], fields["delivery_memo"], fields["memo"],
        F.when(urgent, F.lit("URGENT")).otherwise(F.lit("NORMAL")).alias("urgency"),
        V.first_text(o, SHIPPING_METHOD_KEYS, DEFAULT_SHIPPING_METHOD).alias("shipping_method"),
        F.size("items").cast("int").alias("item_count"),
        items_total(F.col("items")).alias("total_amount"),
        *keep,
    )


def order_totals(good: DataFrame) -> DataFrame:
    return good.select("response_id", "order_pos", items_total(F.col("items")).alias("total_amount"))


def explode_items(good: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per canonical item of accepted orders (before SKU remapping)."""
    return good.select("response_id", "order_pos", F.explode("items").alias("it"), *keep).select(
        "response_id", "order_pos", "it.item_pos", "it.original_code", "it.product_name", "it.option_name",
        "it.quantity", "it.unit_price", "it.total_price", "it.weight", "it.size", *keep,
    )


def normalize_items(good: DataFrame, dim: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Canonical items with ``product_code`` remapped through the SKU dimension, original kept."""
    from orderflow.operators.sku import sku_lookup

    looked = sku_lookup(explode_items(good, keep), dim, "strict")
    return looked.select(
        "response_id", "order_pos", "item_pos", "original_code",
        F.col("mapped_code").alias("product_code"),
        "product_name", "option_name", "quantity", "unit_price", "total_price", "weight", "size", *keep,
    )


def validation_errors(good: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every rule each canonical order breaks, as codes in a fixed order, plus ``is_valid``."""
    o = F.col("f")
    no_items = F.size("items") == 0
    header = [
        F.when(V.first_text(o, HEADER_CHAINS["order_no"]) == "", F.lit("missing_order_no")),
        F.when(no_items, F.lit("missing_items")),
        F.when(V.first_text(o, HEADER_CHAINS["customer_name"]) == "", F.lit("missing_customer_name")),
        F.when(V.first_text(o, HEADER_CHAINS["customer_phone"]) == "", F.lit("missing_customer_phone")),
        F.when(V.first_text(o, HEADER_CHAINS["address1"]) == "", F.lit("missing_address")),
        F.when(no_items, F.lit("no_items")),
    ]

    def item_errors(s: Column, at: Column) -> Column:
        pos = (at + 1).cast("string")  # list entries that are not objects take no number
        return F.array(
            F.when(s["original_code"] == "", F.concat(F.lit("item_"), pos, F.lit("_missing_code"))),
            F.when(s["quantity"] <= 0, F.concat(F.lit("item_"), pos, F.lit("_bad_quantity"))),
        )

    errors = F.array_compact(F.concat(F.array(*header), F.flatten(F.transform("items", item_errors))))
    return good.select("response_id", "order_pos", errors.alias("errors"), *keep).withColumn(
        "is_valid", F.size("errors") == 0
    )


PRODUCT_LIST_KEYS = ("items", "orderItems", "orderProducts")
PRODUCT_NAME_KEYS = ("productName", "name")
PRODUCT_NO_KEYS = ("productNo", "mallProductNo")


def product_log(orders: DataFrame, logged_at: Column, keep: Sequence[str] = ()) -> DataFrame:
    """One log row per ordered item: (logged_at, product name, product number), one timestamp per batch."""
    lst = V.as_list(V.first(F.col("f"), PRODUCT_LIST_KEYS))
    rows = orders.select("response_id", "order_pos", F.posexplode(lst).alias("_pos", "it"), logged_at.alias("logged_at"), *keep)
    rows = rows.where(V.is_object(F.col("it"))).withColumn("_itf", V.fields(F.col("it")))
    m = F.col("_itf")
    return rows.select(
        "response_id", "order_pos", (F.col("_pos") + 1).cast("int").alias("item_pos"), "logged_at",
        V.first_text(m, PRODUCT_NAME_KEYS).alias("product_name"),
        V.first_text(m, PRODUCT_NO_KEYS).alias("product_no"),
        *keep,
    )
