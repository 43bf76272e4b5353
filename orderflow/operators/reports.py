"""Operational reports over the intake, delivery, chat and order tables.

All are grouped aggregates with partial (map-side) aggregation; distinct counts
are planned by Spark as a two-level aggregate, so a hot key (a relay bot, a
best-selling product, a frequent buyer) is reduced before each shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.dates import seoul_date
from orderflow.functions.text import nonblank
from orderflow.operators.flat import tracking_latest
from orderflow.operators.orders import MONEY


def daily_pickup_volume(requests: DataFrame) -> DataFrame:
    """Requests, boxes, distinct phones and events per Seoul day of receipt."""
    return requests.groupBy(F.col("received_day").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum(F.when(F.col("box_count") > 0, F.col("box_count"))), F.lit(0)).cast("bigint").alias("boxes"),
        F.count_distinct(F.when(nonblank("phone"), F.col("phone"))).alias("phones"),
        F.count_distinct("event_key").alias("events"),
    )


def notice_delivery_report(receipts: DataFrame) -> DataFrame:
    """Per target and Seoul day: attempts, outcomes, distinct keys and keys never delivered."""
    ok_keys = receipts.where(F.col("outcome") == "ok").select("target", "message_key").distinct().withColumn(
        "_ever_ok", F.lit(True)
    )
    rows = receipts.join(ok_keys, ["target", "message_key"], "left").withColumn("day", seoul_date("attempted_at"))
    return rows.groupBy("target", "day").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("outcome") == "ok").alias("ok"),
        F.count_if(F.col("outcome") == "falsy").alias("falsy"),
        F.count_if(F.col("outcome") == "error").alias("errors"),
        F.count_distinct("message_key").alias("keys"),
        F.count_distinct(F.when(F.col("_ever_ok").isNull(), F.col("message_key"))).alias("unresolved"),
    )



NOTICE_TARGETS = ("chat", "gateway")


def notice_retry_queue(receipts: DataFrame, as_of: Column) -> DataFrame:
    """Notice keys no attempt delivered yet, with their latest failure and age in minutes at ``as_of``.

    A staff or customer notice stays pending until one attempt succeeds, so the
    monitor sends it again on its next pass; this lists what it will resend.
    One grouped aggregate per (target, key), reduced map-side before the shuffle.
    """
    last = F.struct(F.col("attempted_at"), F.col("receipt_id"))
    per_key = (
        receipts.where(F.col("target").isin(*NOTICE_TARGETS) & F.col("message_key").isNotNull())
        .groupBy("target", "message_key")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(F.col("outcome") == "ok").alias("_ok"),
            F.min("attempted_at").alias("first_attempt_at"),
            F.max("attempted_at").alias("last_attempt_at"),
            F.max_by(F.struct("outcome", "error"), last).alias("_last"),
        )
        .where(F.col("_ok") == 0)
    )
    age_us = F.unix_micros(as_of) - F.unix_micros("first_attempt_at")
    return per_key.select(
        "target",
        "message_key",
        "attempts",
        "first_attempt_at",
        "last_attempt_at",
        F.col("_last.outcome").alias("last_outcome"),
        F.col("_last.error").alias("last_error"),
        F.floor(age_us / F.lit(60_000_000)).cast("bigint").alias("age_minutes"),
    )


def late_event_report(chat_events: DataFrame, threshold_s: int = 86400) -> DataFrame:
    """Per Seoul day of arrival: deliveries, late deliveries and the largest delay in whole seconds."""
    rows = chat_events.where(F.col("event_time").isNotNull()).select(
        seoul_date("received_at").alias("day"),
        (F.unix_micros("received_at") - F.col("event_time") * F.lit(1_000_000)).alias("_delay_us"),
    )
    agg = rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(F.col("_delay_us") > F.lit(threshold_s * 1_000_000)).alias("late"),
        F.max("_delay_us").alias("_max_us"),
    )
    secs = F.col("_max_us") / F.lit(1_000_000)
    truncated = F.when(secs >= 0, F.floor(secs)).otherwise(F.ceil(secs)).cast("bigint")
    return agg.select("day", "deliveries", "late", truncated.alias("max_delay_s"))


def buyer_order_summary(orders: DataFrame) -> DataFrame:
    """Per buyer phone as written: orders, distinct order numbers, items and amount."""
    rows = orders.where(nonblank("customer_phone"))
    return rows.groupBy(F.col("customer_phone").alias("phone")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct(F.when(nonblank("order_no"), F.col("order_no"))).alias("distinct_order_nos"),
        F.sum("item_count").cast("bigint").alias("items"),
        F.sum(F.col("total_amount").cast(MONEY)).cast("double").alias("total_amount"),
    )


def validation_report(validated: DataFrame) -> DataFrame:
    """Per run and rule: orders breaking it and occurrences; plus a 'valid' row per run.

    Every order also counts once under the code ``valid``, so rules and valid orders come from one
    pass over the orders, and a run without a valid order still has its row.
    """
    codes = validated.select(
        "run_id", "response_id", "order_pos", "is_valid", F.explode(F.array_append("errors", F.lit("valid"))).alias("code")
    ).withColumn("code", F.regexp_replace("code", r"^item_[0-9]+_", "item_"))
    broken = F.col("code") != "valid"
    counted = codes.groupBy("run_id", "code").agg(
        F.count_distinct(F.when(broken, F.col("response_id")), F.when(broken, F.col("order_pos"))).alias("orders"),
        F.count_if(broken | F.col("is_valid")).alias("occurrences"),
    )
    return counted.select("run_id", "code", F.when(broken, F.col("orders")).otherwise(F.col("occurrences")).alias("orders"), "occurrences")


def daily_sku_demand(items_with_date: DataFrame) -> DataFrame:
    """Per remapped product code and order day: items, quantity, amount and distinct orders."""
    canonical = F.col("order_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
    day = F.when(canonical, F.call_function("try_to_date", F.substr("order_date", F.lit(1), F.lit(10)), F.lit("yyyy-MM-dd")))
    return items_with_date.withColumn("day", day).groupBy("product_code", "day").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum(F.col("total_price").cast(MONEY)).cast("double").alias("amount"),
        F.count_distinct("response_id", "order_pos").alias("orders"),
    )


def key_ledger(processed_keys: DataFrame) -> DataFrame:
    """Stored processed keys as a set per kind, with first storage time and number of copies."""
    return processed_keys.groupBy("kind", "key").agg(
        F.min("recorded_at").alias("first_recorded_at"), F.count(F.lit(1)).alias("times")
    )


def latest_rows(named: DataFrame) -> DataFrame:
    """Rows of each sheet's latest snapshot."""
    latest = named.groupBy("sheet_id").agg(F.max("snapshot_id").alias("snapshot_id"))
    return named.join(latest, ["sheet_id", "snapshot_id"], "left_semi")


def pickup_backlog(named: DataFrame, min_weeks: int = 2) -> DataFrame:
    """Requests still waiting for arrival: named rows of the latest snapshot without an arrival mark,
    at least ``min_weeks`` snapshots after the row first appeared."""
    from orderflow.functions.dates import clean_date

    first_seen = named.where(nonblank("name")).groupBy("sheet_id", "row_num").agg(
        F.min("snapshot_id").alias("first_seen")
    )
    waiting = latest_rows(named).where(nonblank("name") & ~nonblank("arrival_mark"))
    return (
        waiting.join(first_seen, ["sheet_id", "row_num"])
        .withColumn("weeks_waiting", F.col("snapshot_id") - F.col("first_seen"))
        .where(F.col("weeks_waiting") >= min_weeks)
        .select(
            "sheet_id", "row_num", "name", "phone", clean_date("desired_date").alias("desired_date"),
            "first_seen", F.col("snapshot_id").alias("latest_snapshot"), "weeks_waiting",
        )
    )


def intake_reconciliation(requests: DataFrame, named: DataFrame) -> DataFrame:
    """Chat requests against ledger rows per (phone, cleaned desired date).

    status: ``matched`` (boxes requested equal ledger rows), ``box_mismatch``,
    ``missing_in_ledger`` (requested in chat, no ledger row) or ``ledger_only``.
    """
    from orderflow.functions.dates import clean_date
    from orderflow.functions.text import utrim

    asked = requests.where(F.col("box_count") > 0).groupBy(
        utrim("phone").alias("phone"), clean_date("desired_date").alias("desired_date")
    ).agg(F.count(F.lit(1)).alias("requests"), F.sum("box_count").cast("bigint").alias("requested_boxes"))
    booked = latest_rows(named).where(nonblank("name")).groupBy(
        utrim("phone").alias("phone"), clean_date("desired_date").alias("desired_date")
    ).agg(F.count(F.lit(1)).alias("ledger_rows"))
    joined = asked.join(booked, ["phone", "desired_date"], "full_outer")
    status = (
        F.when(F.col("requests").isNull(), F.lit("ledger_only"))
        .when(F.col("ledger_rows").isNull(), F.lit("missing_in_ledger"))
        .when(F.col("requested_boxes") != F.col("ledger_rows"), F.lit("box_mismatch"))
        .otherwise(F.lit("matched"))
    )
    return joined.select(
        "phone", "desired_date",
        F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"),
        F.coalesce("requested_boxes", F.lit(0)).cast("bigint").alias("requested_boxes"),
        F.coalesce("ledger_rows", F.lit(0)).cast("bigint").alias("ledger_rows"),
        status.alias("status"),
    )


def order_lifecycle(listed: DataFrame, flat: DataFrame, receipts: DataFrame, feed: DataFrame) -> DataFrame:
    """Where every fetched order stands: not sent, failed, accepted, in the warehouse or shipped.

    ``listed`` holds the orders of the shop's order lists (order_no, status, fetched_at, response_id,
    order_pos), ``flat`` those of the flat lists (order_no, fetched_at).  Orders that only receipts
    or the warehouse know are left out.
    """
    place = F.struct("fetched_at", "response_id", "order_pos")
    fetched = listed.select("order_no", "fetched_at", "status", place.alias("place")).unionByName(flat, allowMissingColumns=True)
    orders = fetched.where(F.col("order_no").isNotNull()).groupBy("order_no").agg(
        F.min("fetched_at").alias("first_fetched_at"), F.max_by("status", "place").alias("shop_status")
    )
    sent = receipts.where(F.col("target") == "warehouse").groupBy(F.col("message_key").alias("order_no")).agg(
        F.count(F.lit(1)).alias("attempts"), F.min(F.when(F.col("outcome") == "ok", F.col("attempted_at"))).alias("accepted_at")
    )
    shipped = feed.groupBy("client_order_no").agg(F.min(F.when(F.col("status") == "SHIPPED", F.col("updated_at"))).alias("shipped_at"))
    state = tracking_latest(feed).join(shipped, "client_order_no").select(
        F.col("client_order_no").alias("order_no"), F.col("status").alias("warehouse_status"), "tracking_no", "shipped_at",
        F.lit(True).alias("known"),
    )
    stage = (
        F.when(F.col("shipped_at").isNotNull(), "shipped").when(F.col("known"), "in_warehouse")
        .when(F.col("accepted_at").isNotNull(), "accepted").when(F.col("attempts") > 0, "failed").otherwise("not_sent")
    )
    return orders.join(sent, "order_no", "left").join(state, "order_no", "left").select(
        "order_no", "first_fetched_at", "shop_status", F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"), "accepted_at",
        "warehouse_status", "tracking_no", "shipped_at", stage.alias("stage"),
    )
