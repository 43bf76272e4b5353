"""Fulfilment runs: stage, normalize, quarantine, send, receipt and report -- and their artifacts."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions import variant as V
from orderflow.functions.dates import seoul_wallclock
from orderflow.operators import orders as O
from orderflow.operators import outbound as B
from orderflow.operators import sku as S
from orderflow.operators.common import first_per_key
from orderflow.operators.flat import tracking_latest
from orderflow.plans.orders import latest_run
from orderflow.session import new_run_dir
from orderflow.sinks.files import write_csv_with_bom
from orderflow.sinks.outbox import RECEIPT_SCHEMA, Sender, acknowledge, deliver_and_store
from orderflow.sinks.tables import read_if_exists, replace_partitions, write_and_reload, write_parquet
from orderflow.sources import shop
from orderflow.sources.tables import distinct_rows, read_table

AsOf = str | _dt.datetime | None
PAID = "PAY_DONE"


def _paid(orders: DataFrame) -> DataFrame:
    """Drop orders whose status is present and not paid."""
    status = V.text(V.entry(F.col("f"), "orderStatusType"))
    return orders.where(status.isNull() | (status == PAID))


def _default_run(responses: DataFrame) -> str:
    return latest_run(responses).first()["run_id"]


def stage_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stage every run's raw orders partitioned by run, plus a run manifest naming the latest run.

    Re-staging a run replaces that run's partition.  The manifest lists every
    run, empty ones included, so an empty latest run makes no order latest.
    """
    out_dir = out_dir or new_run_dir(spark, "stage")
    responses = shop.read_responses(spark, data_dir)
    orders = shop.unwrap_order_responses(responses)
    replace_partitions(orders.select("run_id", "response_id", "order_pos", "order_no", "order_json", "fetched_at"), f"{out_dir}/staged", ["run_id"])
    runs = responses.where(F.col("endpoint") == "orders").groupBy("run_id").agg(F.max("fetched_at").alias("last_fetched_at"))
    counts = orders.groupBy("run_id").agg(F.count(F.lit(1)).alias("orders"))
    latest = latest_run(responses).withColumn("is_latest", F.lit(True))
    manifest = runs.join(counts, "run_id", "left").join(F.broadcast(latest), "run_id", "left").select(
        "run_id", "last_fetched_at", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("is_latest", F.lit(False)).alias("is_latest"),
    )
    manifest = write_and_reload(manifest, f"{out_dir}/manifest")
    # A run that was staged before and has no order any more keeps no rows.
    filled = manifest.where("orders > 0").select("run_id")
    staged = read_if_exists(spark, f"{out_dir}/staged", STAGED_SCHEMA).join(filled, "run_id", "left_semi")
    pointer = manifest.where("is_latest").select("run_id", "is_latest")
    return staged.join(F.broadcast(pointer), "run_id", "left").select(
        "run_id", "response_id", "order_pos", "order_no", "order_json", F.coalesce("is_latest", F.lit(False)).alias("is_latest")
    )


def _run_orders(responses: DataFrame, run_id: str) -> DataFrame:
    return _paid(shop.orders_variant(responses.where(F.col("run_id") == run_id)))


STAGED_SCHEMA = (
    "response_id BIGINT, order_pos INT, order_no STRING, order_json STRING, fetched_at TIMESTAMP, run_id STRING"
)
MANIFEST_SCHEMA = "run_id STRING, orders BIGINT, staged_at TIMESTAMP"


def _stage(orders: DataFrame, run_id: str, out_dir: str) -> None:
    """Log a run's products, keep its raw orders as run history, and name the run as the latest in the manifest."""
    stamp = orders.groupBy().agg(F.max("fetched_at").alias("logged_at"))
    log = O.product_log(orders.crossJoin(F.broadcast(stamp)), F.col("logged_at"))
    write_parquet(log, f"{out_dir}/product_log", mode="append")
    raw = shop.with_order_ids(orders).withColumn("order_json", F.to_json("order"))
    replace_partitions(
        raw.select("response_id", "order_pos", "order_no", "order_json", "fetched_at", "run_id"), f"{out_dir}/staged", ["run_id"]
    )
    entry = orders.groupBy().agg(F.count("*").alias("orders")).select(
        F.lit(run_id).alias("run_id"), "orders", F.current_timestamp().alias("staged_at")
    )
    write_parquet(entry, f"{out_dir}/manifest", mode="append")


def latest_stage(spark: SparkSession, out_dir: str) -> DataFrame:
    """The raw orders of the run that the manifest names last."""
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{out_dir}/manifest")
    last = manifest.orderBy(F.desc("staged_at")).first()
    # A run staged without orders has none, whatever an earlier stage of it left.
    rows = read_if_exists(spark, f"{out_dir}/staged", STAGED_SCHEMA).where((F.col("run_id") == last["run_id"]) & F.lit(last["orders"] > 0))
    return shop.staged_orders(rows)


def _outbox(lines: DataFrame) -> DataFrame:
    return B.json_payloads(lines).select(
        "response_id", "order_pos", F.lit("warehouse").alias("target"),
        F.col("idempotency_key").alias("message_key"), F.col("body").alias("payload"),
    )


def fulfilment_run(
    spark: SparkSession,
    data_dir: str,
    run_id: str | None = None,
    as_of: AsOf = None,
    memo_prefix: str = B.DEFAULT_MEMO_PREFIX,
    sender: Sender = acknowledge,
    out_dir: str | None = None,
) -> DataFrame:
    """One fulfilment run over a fetch run's paid orders; returns its outbound lines.

    Writes under ``out_dir``: ``product_log`` (appended), ``staged`` (raw
    orders by run), ``manifest`` (which run is the latest stage), ``rejects``, ``canonical_orders``, ``lines``,
    ``receipts`` (one per request), ``outcomes`` and ``report``.
    """
    out_dir = out_dir or new_run_dir(spark, "fulfilment")
    responses = shop.read_responses(spark, data_dir)
    run_id = run_id or _default_run(responses)
    orders = _run_orders(responses, run_id).persist()
    mappings = read_table(spark, data_dir, "sku_mappings")
    dim = S.first_nonempty_mapping(mappings)
    _stage(orders, run_id, out_dir)
    with_items = O.with_items(orders)
    write_parquet(O.quarantine_orders(with_items), f"{out_dir}/rejects")
    write_parquet(O.normalize_orders(O.accepted(with_items), as_of), f"{out_dir}/canonical_orders")
    lines = write_and_reload(B.outbound_lines(orders, dim, as_of, memo_prefix), f"{out_dir}/lines")
    receipts = deliver_and_store(_outbox(lines), f"{out_dir}/receipts", sender, run_id)
    receipts = receipts.withColumn("receipt_id", F.lit(0).cast("bigint"))
    outcomes = write_and_reload(B.order_outcomes(with_items, receipts, ("reject_reason",)), f"{out_dir}/outcomes")
    runs = spark.createDataFrame([(run_id,)], "run_id STRING")
    write_parquet(B.run_summary(runs, outcomes), f"{out_dir}/report")
    orders.unpersist()
    return lines.select(*B.LINE_COLUMNS)


def staged_fulfilment(
    spark: SparkSession,
    data_dir: str,
    stage_run_id: str | None = None,
    as_of: AsOf = None,
    memo_prefix: str = B.DEFAULT_MEMO_PREFIX,
    sender: Sender = acknowledge,
    out_dir: str | None = None,
) -> DataFrame:
    """Stage a run's paid orders, then send the latest stage, minus orders already accepted; returns the lines sent.

    A run without paid orders is replaced by the latest run that has any.  Writes under
    ``out_dir``: ``product_log``, ``staged``, ``manifest``, ``lines`` and ``receipts``; a
    re-run with the same folder returns nothing.
    """
    out_dir = out_dir or new_run_dir(spark, "staged_fulfilment")
    responses = shop.read_responses(spark, data_dir).where(F.col("endpoint") == "orders")
    stage_run_id = stage_run_id or _default_run(responses)
    orders = _run_orders(responses, stage_run_id).persist()
    if orders.isEmpty():
        orders.unpersist()
        last = _paid(shop.orders_variant(responses)).groupBy().agg(F.max_by("run_id", F.struct("fetched_at", "run_id"))).first()[0]
        stage_run_id = last or stage_run_id
        orders = _run_orders(responses, stage_run_id).persist()
    _stage(orders, stage_run_id, out_dir)
    orders.unpersist()
    orders = latest_stage(spark, out_dir)
    dim = S.first_nonempty_mapping(read_table(spark, data_dir, "sku_mappings"))
    lines = B.outbound_lines(orders, dim, as_of, memo_prefix)
    landed = read_table(spark, data_dir, "send_receipts")
    if as_of is not None:
        landed = landed.where(seoul_wallclock("attempted_at") < O.as_of_column(as_of))
    # What this job sent itself counts whatever its time.
    own = read_if_exists(spark, f"{out_dir}/receipts", RECEIPT_SCHEMA)
    accepted = landed.select("target", "message_key", "outcome").unionByName(own.select("target", "message_key", "outcome"))
    accepted = accepted.where((F.col("target") == "warehouse") & (F.col("outcome") == "ok"))
    accepted_keys = accepted.select(F.col("message_key").alias("company_order_id")).distinct()
    todo = lines.join(accepted_keys, "company_order_id", "left_anti")
    todo = write_and_reload(todo.select(*B.LINE_COLUMNS), f"{out_dir}/lines")
    deliver_and_store(_outbox(todo), f"{out_dir}/receipts", sender, stage_run_id)
    return todo


def resend_failed_orders(
    spark: SparkSession,
    data_dir: str,
    as_of: AsOf = None,
    memo_prefix: str = B.DEFAULT_MEMO_PREFIX,
    sender: Sender = acknowledge,
    out_dir: str | None = None,
) -> DataFrame:
    """Send every order again that the warehouse was asked to ship and never accepted, with its whole request body.

    The body is rebuilt from the order's latest fetched record.  An order that is no longer paid, or of
    which no record or no usable line is left, is listed without a body and not sent.  Writes
    ``failed`` (the returned list) and ``receipts`` under ``out_dir``; an order accepted there is not
    listed by a later run with the same folder.
    """
    out_dir = out_dir or new_run_dir(spark, "resend")
    landed = read_table(spark, data_dir, "send_receipts")
    own = read_if_exists(spark, f"{out_dir}/receipts", RECEIPT_SCHEMA)
    failed = B.failed_deliveries(landed.unionByName(own, allowMissingColumns=True)).withColumnRenamed("message_key", "order_no")
    responses = shop.read_responses(spark, data_dir)
    latest = B.latest_listing(shop.orders_variant(responses), failed)
    latest = write_and_reload(latest.where(F.col("status").isNull() | (F.col("status") == PAID)), f"{out_dir}/resent_records")
    # Only the responses that hold such an order are parsed again.
    records = shop.orders_variant(responses.join(latest, "response_id", "left_semi")).join(latest, ["response_id", "order_pos"], "left_semi")
    dim = S.first_nonempty_mapping(read_table(spark, data_dir, "sku_mappings"))
    bodies = B.json_payloads(B.outbound_lines(records, dim, as_of, memo_prefix), count_lines=True)
    found = latest.select("order_no", "response_id", "order_pos").join(bodies.drop("idempotency_key"), ["response_id", "order_pos"])
    listed = failed.join(found, "order_no", "left").select(
        "order_no", "attempts", "last_attempt_at", "last_outcome", "last_error", "response_id", "order_pos",
        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"), "body",
    )
    listed = write_and_reload(listed, f"{out_dir}/failed")
    outbox = listed.where(F.col("body").isNotNull()).select(
        F.lit("warehouse").alias("target"), F.col("order_no").alias("message_key"), F.col("body").alias("payload")
    )
    deliver_and_store(outbox, f"{out_dir}/receipts", sender, "resend")
    return listed


def stop_wrong_shipments(
    spark: SparkSession, data_dir: str, cancelled_statuses: Sequence[str] = ("CANCEL_DONE",), out_dir: str | None = None
) -> DataFrame:
    """Accepted orders that must not leave as they are: cancelled since, accepted twice, or with default goods.

    Orders that were shipped already are left out.  Writes one hold request per order to
    ``warehouse_outbox`` under ``out_dir``.
    """
    out_dir = out_dir or new_run_dir(spark, "stop_shipments")
    responses = shop.read_responses(spark, data_dir)
    feed = distinct_rows(read_table(spark, data_dir, "tracking_feed"), "tracking_feed")
    shipped = feed.where(F.col("status") == "SHIPPED").select(F.col("client_order_no").alias("order_no"))
    accepted = write_and_reload(B.accepted_orders(read_table(spark, data_dir, "send_receipts")).join(shipped, "order_no", "left_anti"), f"{out_dir}/accepted")

    def latest(records: DataFrame) -> DataFrame:
        mine = records.join(accepted.select("order_no"), "order_no", "left_semi")
        return first_per_key(mine, ["order_no"], ["fetched_at", "response_id", "order_pos"], last=True)

    record = ["order_no", "status", "fetched_at", "response_id", "order_pos"]
    listed = write_and_reload(latest(shop.with_order_ids(shop.orders_variant(responses)).select(*record)), f"{out_dir}/listed")
    details = responses.where((F.col("endpoint") == "order_detail") & (F.col("http_status") == 200)).select(
        F.col("request_key").alias("order_no"), F.try_variant_get(F.try_parse_json("body"), "$.orderStatusType", "string").alias("status"),
        "fetched_at", "response_id", F.lit(None).cast("int").alias("order_pos"),
    )
    status = latest(listed.unionByName(details)).select("order_no", F.col("status").alias("shop_status"))
    # Only the responses that hold such an order are parsed again.
    place = ["response_id", "order_pos"]
    orders = shop.orders_variant(responses.join(listed, "response_id", "left_semi")).join(listed, place, "left_semi")
    lines = B.outbound_lines(orders, S.first_nonempty_mapping(read_table(spark, data_dir, "sku_mappings")))
    defaults = lines.groupBy(*place).agg(F.count_if("is_default_goods").alias("default_lines"))
    defaults = listed.select("order_no", *place).join(defaults, place).select("order_no", "default_lines")
    state = tracking_latest(feed).select(F.col("client_order_no").alias("order_no"), F.col("status").alias("warehouse_status"))
    judged = accepted.join(status, "order_no", "left").join(defaults, "order_no", "left").join(state, "order_no", "left").select(
        "order_no", "accepted_count", "outbound_ids", "shop_status",
        F.coalesce(F.col("shop_status").isin(*cancelled_statuses), F.lit(False)).alias("is_cancelled"),
        F.coalesce("default_lines", F.lit(0)).cast("bigint").alias("default_lines"), "warehouse_status",
    )
    wrong = judged.where(F.col("is_cancelled") | (F.col("accepted_count") > 1) | (F.col("default_lines") > 0))
    wrong = write_and_reload(wrong, f"{out_dir}/wrong_shipments")
    hold = F.to_json(F.struct(F.lit("hold").alias("action"), "order_no", "outbound_ids", "is_cancelled", "accepted_count", "default_lines"))
    outbox = wrong.select(F.lit("warehouse").alias("target"), F.concat(F.lit("hold:"), "order_no").alias("message_key"), hold.alias("payload"))
    write_parquet(outbox, f"{out_dir}/warehouse_outbox")
    return wrong


def _write_by_run(rows: DataFrame, path: str) -> None:
    """Write JSON files by run: small runs get one file each, large ones are split among tasks."""
    rows.hint("rebalance", "run_id").write.mode("overwrite").partitionBy("run_id").json(path)


def write_run_artifacts(spark: SparkSession, data_dir: str, n_errors: int = 5, out_dir: str | None = None) -> DataFrame:
    """Per run: the final report with error sample and processed orders, plus canonical orders and items, as JSON."""
    out_dir = out_dir or new_run_dir(spark, "run_artifacts")
    responses = shop.read_responses(spark, data_dir)
    # Parsed once: outcomes, orders and items all come from these rows.
    parsed = O.with_items(shop.orders_variant(responses)).drop("order").persist()
    outcomes = write_and_reload(
        B.order_outcomes(parsed, read_table(spark, data_dir, "send_receipts"), ("reject_reason",)), f"{out_dir}/outcomes"
    )
    runs = responses.where(F.col("endpoint") == "orders").select("run_id").distinct()
    # The list comes with the counts, so that the outcomes are read once for both.
    order = F.when(F.col("outcome") != "no_items", F.struct("response_id", "order_pos", "order_label"))
    summary = B.run_summary(runs, outcomes, processed=F.transform(F.array_sort(F.collect_list(order)), lambda e: e["order_label"]))
    sample = B.error_sample(outcomes, n_errors)
    errors = sample.groupBy("run_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "order_label"))), lambda e: e["order_label"]).alias("errors")
    )
    empty = F.array().cast("array<string>")
    report = summary.join(errors, "run_id", "left").select(
        "run_id", "fetched", "normalized", "succeeded", "failed", "status",
        F.coalesce("errors", empty).alias("errors"), F.coalesce("processed", empty).alias("processed"),
    )
    report.write.mode("overwrite").partitionBy("run_id").json(f"{out_dir}/report")
    good = O.accepted(parsed)
    _write_by_run(O.normalize_orders(good, keep=["run_id"]), f"{out_dir}/canonical_orders")
    mapping = S.first_nonempty_mapping(read_table(spark, data_dir, "sku_mappings"))
    _write_by_run(O.normalize_items(good, mapping, keep=["run_id"]), f"{out_dir}/canonical_items")
    parsed.unpersist()
    schema = (
        "fetched BIGINT, normalized BIGINT, succeeded BIGINT, failed BIGINT, status STRING, "
        "errors ARRAY<STRING>, processed ARRAY<STRING>, run_id STRING"
    )
    back = spark.read.schema(schema).json(f"{out_dir}/report")
    return back.select("run_id", "fetched", "normalized", "succeeded", "failed", "status", "errors", "processed")


def append_product_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append every run's product log (stamped with the run's last fetch time) to the log table."""
    out_dir = out_dir or new_run_dir(spark, "product_log")
    responses = shop.read_responses(spark, data_dir).where(F.col("endpoint") == "orders")
    orders = shop.orders_variant(responses)
    stamps = responses.groupBy("run_id").agg(F.max("fetched_at").alias("logged_at"))
    with_run = O.product_log(orders.join(stamps, "run_id"), F.col("logged_at"), keep=["run_id"])
    write_parquet(
        with_run.select("run_id", "response_id", "order_pos", "item_pos", "logged_at", "product_name", "product_no"),
        f"{out_dir}/product_log", mode="append",
    )
    return spark.read.parquet(f"{out_dir}/product_log").select(
        "run_id", "response_id", "order_pos", "item_pos", "logged_at", "product_name", "product_no"
    )


def deliver_outbox(spark: SparkSession, data_dir: str, sender: Sender = acknowledge, out_dir: str | None = None) -> DataFrame:
    """Send the request bodies of all orders that the warehouse has not accepted, and return the receipt of each attempt."""
    out_dir = out_dir or new_run_dir(spark, "deliver")
    resend_failed_orders(spark, data_dir, sender=sender, out_dir=out_dir)
    return read_if_exists(spark, f"{out_dir}/receipts", RECEIPT_SCHEMA)


def export_sku_csv(
    spark: SparkSession,
    data_dir: str,
    source: str = "sheet",
    policy: str = "strict",
    header: tuple[str, str] = ("SKU", "그룹"),
    out_dir: str | None = None,
) -> DataFrame:
    """Write a SKU dimension as CSV with a byte-order mark and header; return the file read back."""
    out_dir = out_dir or new_run_dir(spark, "sku_csv")
    dim = S.build_sku_dimension(read_table(spark, data_dir, "sku_mappings"), source, policy)
    return write_csv_with_bom(dim.select("source_sku", "target_sku"), f"{out_dir}/sku_mapping_csv", header)
