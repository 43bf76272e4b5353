"""Order jobs: shop responses -> canonical orders, SKU lookups, outbound lines, outcomes and reports."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.dates import format_wallclock
from orderflow.operators import calendar as Cal
from orderflow.operators import orders as O
from orderflow.operators import outbound as B
from orderflow.operators import reports as R
from orderflow.operators import sku as S
from orderflow.operators.common import first_per_key
from orderflow.operators.fetches import fetch_gaps, fetch_windows
from orderflow.operators.flat import flat_listings, flat_orders
from orderflow.operators.flat import outbound_status as _outbound_status
from orderflow.session import new_run_dir
from orderflow.sinks.tables import write_and_reload, write_parquet
from orderflow.sources import shop
from orderflow.sources.tables import distinct_rows, read_table

AsOf = str | _dt.datetime | None


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return shop.read_responses(spark, data_dir)


def _mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sku_mappings")


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return shop.with_order_ids(shop.orders_variant(_responses(spark, data_dir)))


def _dim(spark: SparkSession, data_dir: str, sources: Sequence[str] = ("sheet", "csv")) -> DataFrame:
    return S.first_nonempty_mapping(_mappings(spark, data_dir), sources)


def _with_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.with_items(shop.orders_variant(_responses(spark, data_dir)))


def unwrap_order_responses(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per fetched order; writes how many responses of each run held none as ``empty_responses``."""
    out_dir = out_dir or new_run_dir(spark, "unwrap_orders")
    responses = _responses(spark, data_dir)
    empty = shop.empty_responses(responses).groupBy("run_id").agg(F.count(F.lit(1)).alias("responses"))
    write_parquet(empty, f"{out_dir}/empty_responses")
    return shop.unwrap_order_responses(responses)


def filter_paid_orders(
    spark: SparkSession, data_dir: str, status: str = "PAY_DONE", lo: AsOf = None, hi: AsOf = None
) -> DataFrame:
    """Orders of ``status`` whose parsed order time lies in [lo, hi] (Seoul wall clock, both inclusive)."""
    dated = O.with_order_date(_orders(spark, data_dir))
    keep = (F.col("status") == status) & F.col("parsed").isNotNull()
    if lo is not None:
        keep = keep & (F.col("parsed") >= O.as_of_column(lo))
    if hi is not None:
        keep = keep & (F.col("parsed") <= O.as_of_column(hi))
    return dated.where(keep).select("response_id", "order_pos", "order_no", F.col("parsed").alias("order_at"))


def order_timestamp(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    return O.order_timestamp(shop.orders_variant(_responses(spark, data_dir)), as_of)


def quarantine_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rejected orders with the first failure; written to a rejects table and read back."""
    out_dir = out_dir or new_run_dir(spark, "quarantine")
    return write_and_reload(O.quarantine_orders(_with_items(spark, data_dir)), f"{out_dir}/rejects")


def normalize_orders(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    return O.normalize_orders(O.accepted(_with_items(spark, data_dir)), as_of)


def normalize_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.normalize_items(O.accepted(_with_items(spark, data_dir)), _dim(spark, data_dir))


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.order_totals(O.accepted(_with_items(spark, data_dir)))


def validate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.validation_errors(O.accepted(_with_items(spark, data_dir)))


def latest_run(responses: DataFrame, endpoint: str = "orders") -> DataFrame:
    """One-row frame: the run whose responses were fetched last (ties: the greater run id)."""
    runs = responses.where(F.col("endpoint") == endpoint).groupBy("run_id").agg(F.max("fetched_at").alias("last"))
    return runs.groupBy().agg(F.max_by("run_id", F.struct("last", "run_id")).alias("run_id"))


def latest_staged_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    responses = _responses(spark, data_dir)
    # One row names the latest run; only its responses are parsed.
    latest = responses.join(F.broadcast(latest_run(responses)), "run_id", "left_semi")
    return shop.unwrap_order_responses(latest).select(
        "response_id", "run_id", "fetched_at", "order_pos", "order_no", "status", "order_json"
    )


def product_log(spark: SparkSession, data_dir: str, logged_at: AsOf = None) -> DataFrame:
    """Product log rows; ``logged_at`` defaults to the latest fetch time in the table."""
    orders = shop.orders_variant(_responses(spark, data_dir))
    if logged_at is None:
        stamp = orders.groupBy().agg(F.max("fetched_at").alias("logged_at"))
        return O.product_log(orders.crossJoin(F.broadcast(stamp)), F.col("logged_at"))
    return O.product_log(orders, F.lit(logged_at).cast("timestamp"))


def order_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest landed detail record per fetched order number; NULL detail when none was found."""
    responses = _responses(spark, data_dir)
    numbers = shop.unwrap_order_responses(responses).where(F.col("order_no").isNotNull()).select("order_no").distinct()
    details = responses.where((F.col("endpoint") == "order_detail") & (F.col("http_status") == 200)).select(
        F.col("request_key").alias("order_no"), "fetched_at", "response_id", "body"
    )
    latest = first_per_key(details, ["order_no"], ["fetched_at", "response_id"], last=True)
    v = F.try_parse_json("body")
    parsed = latest.select(
        "order_no",
        F.try_variant_get(v, "$.orderStatusType", "string").alias("detail_status"),
        F.try_variant_get(v, "$.payType", "string").alias("pay_type"),
        F.try_variant_get(v, "$.claimCount", "bigint").alias("claim_count"),
        "fetched_at",
    )
    return numbers.join(parsed, "order_no", "left")


def build_sku_dimension(spark: SparkSession, data_dir: str, source: str = "sheet", policy: str = "strict") -> DataFrame:
    return S.build_sku_dimension(_mappings(spark, data_dir), source, policy)


def audit_sku_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.audit_sku_mapping(_mappings(spark, data_dir))


def first_nonempty_mapping(spark: SparkSession, data_dir: str, sources: Sequence[str] = ("sheet", "csv")) -> DataFrame:
    return _dim(spark, data_dir, sources)


def sku_lookup(spark: SparkSession, data_dir: str, policy: str = "strict") -> DataFrame:
    items = O.explode_items(O.accepted(_with_items(spark, data_dir)))
    if policy == "trimmed":
        dim = S.build_sku_dimension(_mappings(spark, data_dir), "workflow", "trimmed")
    else:
        dim = _dim(spark, data_dir)
    return S.sku_lookup(items, dim, policy).select(
        "response_id", "order_pos", "item_pos", "original_code", "mapped_code", "hit"
    )


def _lines(spark: SparkSession, data_dir: str, as_of: AsOf = None, memo_prefix: str = B.DEFAULT_MEMO_PREFIX, keep_context: bool = False) -> DataFrame:
    return B.outbound_lines(
        shop.orders_variant(_responses(spark, data_dir)), _dim(spark, data_dir), as_of, memo_prefix, keep_context=keep_context
    )


def outbound_lines(spark: SparkSession, data_dir: str, as_of: AsOf = None, memo_prefix: str = B.DEFAULT_MEMO_PREFIX) -> DataFrame:
    return _lines(spark, data_dir, as_of, memo_prefix)


def goods_id_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.goods_id_table(_lines(spark, data_dir, keep_context=True))


def json_payloads(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    return B.json_payloads(_lines(spark, data_dir, as_of))


def _receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "send_receipts")


def _outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.order_outcomes(shop.orders_variant(_responses(spark, data_dir)), _receipts(spark, data_dir))


def order_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _outcomes(spark, data_dir)


def _runs(responses: DataFrame) -> DataFrame:
    return responses.where(F.col("endpoint") == "orders").select("run_id").distinct()


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    responses = _responses(spark, data_dir)
    outcomes = B.order_outcomes(O.with_items(shop.orders_variant(responses)), _receipts(spark, data_dir), ("reject_reason",))
    return B.run_summary(_runs(responses), outcomes)


def error_sample(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return B.error_sample(_outcomes(spark, data_dir), n)


def unmapped_sku_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.unmapped_sku_report(_lines(spark, data_dir, keep_context=True))


def duplicate_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.duplicate_shipments(_receipts(spark, data_dir))


def buyer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.buyer_order_summary(O.normalize_orders(O.accepted(_with_items(spark, data_dir))))


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    good = O.accepted(_with_items(spark, data_dir))
    return R.validation_report(O.validation_errors(good, keep=["run_id"]))


def daily_sku_demand(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Demand per remapped code and order day; items carry their order's date without a join back."""
    good = O.with_order_date(O.accepted(_with_items(spark, data_dir)), as_of)
    items = good.select("response_id", "order_pos", F.col("formatted").alias("order_date"), F.explode("items").alias("it"))
    flat = items.select(
        "response_id", "order_pos", "order_date", "it.item_pos", "it.original_code", "it.quantity", "it.total_price"
    )
    looked = S.sku_lookup(flat, _dim(spark, data_dir), "strict").withColumnRenamed("mapped_code", "product_code")
    return R.daily_sku_demand(looked)


def business_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    return Cal.business_slots(_responses(spark, data_dir), read_table(spark, data_dir, "holidays"))


def notice_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.notice_delivery_report(_receipts(spark, data_dir))


def notice_retry_queue(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Pending notices to resend; ages are taken at ``as_of``, else at the newest attempt on record."""
    receipts = _receipts(spark, data_dir)
    if as_of is None:
        newest = receipts.select(F.max("attempted_at").alias("t")).first()["t"]
        at = F.lit(newest).cast("timestamp")
    else:
        at = F.to_timestamp(F.lit(as_of))
    return R.notice_retry_queue(receipts, at)


def key_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.key_ledger(read_table(spark, data_dir, "processed_keys"))


def outbound_status(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = read_table(spark, data_dir, "tracking_feed")
    return _outbound_status(_receipts(spark, data_dir), feed)


def order_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fetched order from its first fetch through the warehouse's acceptance to shipping."""
    responses = _responses(spark, data_dir)
    listed = shop.with_order_ids(shop.orders_variant(responses)).select("order_no", "status", "fetched_at", "response_id", "order_pos")
    feed = distinct_rows(read_table(spark, data_dir, "tracking_feed"), "tracking_feed")
    return R.order_lifecycle(listed, flat_listings(flat_orders(responses)), _receipts(spark, data_dir), feed)


def backfill_order_fetches(
    spark: SparkSession, data_dir: str, status: str = "PAY_DONE", page_size: int = 100, out_dir: str | None = None
) -> DataFrame:
    """Every stretch of order time that no complete fetch covered, such as afternoons, weekends and failed pages.

    Writes ``windows`` (all fetched windows) and ``shop_outbox`` (a request for the first page of each gap)
    under ``out_dir``.  A gap whose orders were fetched since is not listed again.
    """
    out_dir = out_dir or new_run_dir(spark, "backfill")
    windows = write_and_reload(fetch_windows(_responses(spark, data_dir), status), f"{out_dir}/windows")
    gaps = write_and_reload(fetch_gaps(windows), f"{out_dir}/gaps")
    first, last = (format_wallclock(F.col(c)) for c in ("gap_from", "gap_to"))
    request = F.to_json(F.struct(
        F.lit(status).alias("status"), first.alias("from"), last.alias("to"), F.lit(page_size).alias("size"), F.lit(0).alias("page")
    ))
    outbox = gaps.select(F.lit("shop").alias("target"), F.concat_ws(":", F.lit("fetch"), "endpoint", first, last).alias("message_key"), "endpoint", request.alias("payload"))
    write_parquet(outbox, f"{out_dir}/shop_outbox")
    return gaps


def scan_sku_csv(spark: SparkSession, data_dir: str, source_col: str = "SKU", target_col: str = "그룹") -> DataFrame:
    """The mapping CSV read by its header: two named columns as source and target, all text."""
    rows = distinct_rows(_mappings(spark, data_dir), "sku_mappings").where(F.col("source") == "csv")
    header = rows.where(F.col("row_num") == 1).select(F.col("source_sku").alias("_h1"), F.col("target_sku").alias("_h2"))
    data = rows.where(F.col("row_num") > 1).crossJoin(F.broadcast(header))

    def pick(name: str) -> F.Column:
        return F.when(F.col("_h1") == name, F.col("source_sku")).when(F.col("_h2") == name, F.col("target_sku"))

    both = ((F.col("_h1") == source_col) | (F.col("_h2") == source_col)) & (
        (F.col("_h1") == target_col) | (F.col("_h2") == target_col)
    )
    return data.where(both).select(
        "row_num",
        F.coalesce(pick(source_col), F.lit("")).alias("source_sku"),
        F.coalesce(pick(target_col), F.lit("")).alias("target_sku"),
    )
