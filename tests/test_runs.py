"""Jobs that act: what they store, what they send, and what happens when they stop halfway."""

from __future__ import annotations

import csv
import datetime as dt
import json
import tempfile
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from orderflow.operators import changes, flat, intake, orders, outbound, reports
from orderflow.plans import intake as intake_jobs
from orderflow.plans import monitor, runs
from orderflow.plans import orders as order_jobs
from orderflow.sinks.files import write_csv_with_bom
from orderflow.sources import shop
from orderflow.streaming import events as stream_events
from orderflow.streaming import ledger as stream_ledger
from tests.landed import fetched, land, mapping, receipt


def responses(spark, *bodies, endpoint="orders", run_id="r1"):
    """API responses made up for the test."""
    rows = [(i, run_id, endpoint, dt.datetime(2026, 3, 2, 4, i), 200, json.dumps(body)) for i, body in enumerate(bodies, 1)]
    return spark.createDataFrame(rows, "response_id long, run_id string, endpoint string, fetched_at timestamp, http_status int, body string")


def test_replayed_batch_sends_nothing_again(spark, small_dir, tmp_path, monkeypatch):
    log = str(tmp_path / "sent")

    def sender(target, key, payload):
        with open(log, "a", encoding="utf-8") as file:
            file.write(json.dumps([target, key]) + "\n")
        return {"result": True}

    def stop(*_):
        raise RuntimeError("stopped after sending")

    out = str(tmp_path / "out")
    with monkeypatch.context() as patch:
        patch.setattr(stream_ledger, "write_state", stop)
        with pytest.raises(Exception, match="stopped after sending"):
            stream_ledger.stream_monitor_notices(spark, small_dir, sender, out)
    sent = Path(log).read_text(encoding="utf-8").splitlines()
    assert sent
    receipts = stream_ledger.stream_monitor_notices(spark, small_dir, sender, out)
    assert Path(log).read_text(encoding="utf-8").splitlines() == sent and len(sent) == len(set(sent))
    assert receipts.count() == len(sent)


def test_stored_notice_keys_stop_the_same_notices(spark, small_dir, tmp_path):
    notices = monitor.monitor_notices(spark, small_dir, str(tmp_path / "out"))
    assert notices.where("audience = 'customer' and kind = 'M'").count() > 0
    keys = spark.read.parquet(str(tmp_path / "out" / "keys"))
    eligible = changes.notice_eligible(monitor.enrich_changes(spark, small_dir)).where("kind = 'M'")
    assert changes.unsent_notices(eligible).count() > 0
    assert changes.unsent_notices(eligible, keys).count() == 0


def test_change_on_a_blank_row_waits_for_the_row(spark):
    cells = lambda name, mark: [None, name, *[None] * 10, mark]
    grid = [(0, cells("Kim", None)), (1, cells(None, "T1")), (2, cells("Kim", "T1")), (3, cells("Kim", "T1"))]
    rows = spark.createDataFrame([("s", i, 2, c) for i, c in grid], "sheet_id string, snapshot_id long, row_num long, cells array<string>")
    named = stream_ledger.ledger_named(rows)
    found = changes.changed_cells(changes.watched_cells(named), rows)
    assert [r.snapshot_id for r in found.collect()] == [1]
    assert [r.snapshot_id for r in changes.reported_changes(found, named).collect()] == [2]


def test_stage_then_send(spark, small_dir, tmp_path):
    out = str(tmp_path / "out")
    lines = runs.staged_fulfilment(spark, small_dir, out_dir=out)
    for name in ("product_log", "staged", "manifest", "receipts"):
        assert spark.read.parquet(f"{out}/{name}").count() > 0
    sent = {r.message_key for r in spark.read.parquet(f"{out}/receipts").collect()}
    assert {r.company_order_id for r in lines.collect()} - {""} <= sent
    again = runs.staged_fulfilment(spark, small_dir, out_dir=out).where("company_order_id <> ''")
    assert again.count() == 0


def test_fulfilment_run_lines_and_tables(spark, small_dir, tmp_path):
    out = str(tmp_path / "out")
    lines = runs.fulfilment_run(spark, small_dir, out_dir=out)
    run_id = spark.read.parquet(f"{out}/manifest").first().run_id
    paid = order_jobs.unwrap_order_responses(spark, small_dir).where(f"run_id = '{run_id}' and coalesce(status, 'PAY_DONE') = 'PAY_DONE'")
    whole = order_jobs.outbound_lines(spark, small_dir).join(paid.select("response_id", "order_pos"), ["response_id", "order_pos"])
    assert Counter(map(tuple, lines.collect())) == Counter(map(tuple, whole.select(*lines.columns).collect()))
    assert runs.latest_stage(spark, out).count() == paid.count() == spark.read.parquet(f"{out}/outcomes").count()


def test_validation_codes(spark):
    body = [{"orderNo": "", "items": [7, {"productCode": "", "quantity": 1, "price": 1}, {"productCode": "A", "quantity": -1, "price": 1}]}, {"orderNo": "N", "items": []}]
    good = orders.accepted(orders.with_items(shop.orders_variant(responses(spark, body))))
    got = {r.order_pos: r.errors for r in orders.validation_errors(good).collect()}
    missing = ["missing_customer_name", "missing_customer_phone", "missing_address"]
    assert got[1] == ["missing_order_no", *missing, "item_1_missing_code", "item_2_bad_quantity"]
    assert got[2] == ["missing_items", *missing, "no_items"]


def test_flat_responses_need_a_named_list(spark):
    order = {"orderNo": "F1"}
    found = flat.flat_orders(responses(spark, [order], {"data": [order]}, {"orders": [order, order]}, order, endpoint="flat_orders"))
    assert Counter(r.response_id for r in found.collect()) == {2: 1, 3: 2}


def test_unusable_times_do_not_stop_the_intake(spark):
    rows = [("a", "1e30", None), ("b", "-1e300", None), ("c", "1772409600", None), ("d", "", 10**17), ("e", "x", None)]
    df = spark.createDataFrame(rows, "event_key string, ts string, event_time long").withColumn("received_at", F.timestamp_seconds(F.lit(1775000000)))
    got = {r.event_key: r.received_date for r in intake.received_dates(df).collect()}
    assert got == {"a": "4/1", "b": "4/1", "c": "3/2", "d": "4/1", "e": "4/1"}


def test_intake_again_returns_nothing(spark, small_dir, tmp_path):
    out = str(tmp_path / "out")
    assert intake_jobs.intake_ledger_rows(spark, small_dir, out_dir=out).count() > 0
    assert intake_jobs.intake_ledger_rows(spark, small_dir, out_dir=out).count() == 0


def test_expiring_dedup_keeps_events_without_a_time(spark, small_dir):
    got = stream_events.stream_dedup_expiring(spark, small_dir, hours=24 * 400)
    keys = {r.event_key for r in intake_jobs.dedup_events(spark, small_dir).select("event_key").collect()}
    assert {r.event_key for r in got.select("event_key").collect()} == keys


def test_csv_reads_back_with_a_standard_reader(spark):
    rows = [('say "hi", you', "1\n2"), ("", " x "), ("back\\slash", '"'), ("a", "b")]
    folder = tempfile.mkdtemp()
    back = write_csv_with_bom(spark.createDataFrame(rows, "a string, b string").repartition(3), f"{folder}/csv", ("SKU", "T"))
    files = list(Path(folder, "csv").glob("*.csv"))
    assert len(files) == 1
    with files[0].open(encoding="utf-8-sig", newline="") as file:
        assert Counter(map(tuple, csv.reader(file))) == Counter([("SKU", "T"), *rows])
    assert Counter(map(tuple, back.collect())) == Counter(rows)


def test_run_artifacts_agree_with_the_single_jobs(spark, small_dir, tmp_path):
    out = str(tmp_path / "out")
    report = runs.write_run_artifacts(spark, small_dir, out_dir=out)
    summary = order_jobs.run_summary(spark, small_dir)
    assert Counter(map(tuple, report.select(*summary.columns).collect())) == Counter(map(tuple, summary.collect()))
    processed = Counter((r.run_id, label) for r in report.collect() for label in r.processed)
    outcomes = order_jobs.order_outcomes(spark, small_dir).where("outcome <> 'no_items'")
    assert processed == Counter((r.run_id, r.order_label) for r in outcomes.collect())
    assert spark.read.json(f"{out}/canonical_orders").count() == order_jobs.normalize_orders(spark, small_dir).count()
    assert spark.read.json(f"{out}/canonical_items").count() == order_jobs.normalize_items(spark, small_dir).count()


def test_many_responses_get_more_tasks(spark, tmp_path):
    landed = land(spark, tmp_path, shop_responses=[fetched(at, f"r{at % 3}", []) for at in range(2600)])
    sizes = [r["count"] for r in shop.read_responses(spark, landed).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 2600 and max(sizes) < 600


def test_logs_and_reports_by_run(spark, small_dir, tmp_path):
    run_of = {(r.response_id, r.order_pos): r.run_id for r in order_jobs.unwrap_order_responses(spark, small_dir).collect()}
    log = runs.append_product_log(spark, small_dir, str(tmp_path / "log")).collect()
    plain = order_jobs.product_log(spark, small_dir)
    assert len(log) == plain.count() and all(r.run_id == run_of[r.response_id, r.order_pos] for r in log)
    broken = Counter()
    for r in order_jobs.validate_orders(spark, small_dir).collect():
        broken[run_of[r.response_id, r.order_pos]] += not r.is_valid
    latest = order_jobs.latest_staged_orders(spark, small_dir)
    assert {r.run_id for r in latest.collect()} <= set(run_of.values()) and latest.select("run_id").distinct().count() <= 1
    reported = {r.run_id for r in order_jobs.validation_report(spark, small_dir).collect()}
    assert {run for run, count in broken.items() if count} <= reported


def test_validation_report_counts_in_one_pass(spark, tmp_path):
    # Validated orders made up for the test: response 1 comes twice, run b has no valid order, and one run is unnamed.
    bad = ["missing_address", "item_1_missing_code", "item_3_missing_code"]
    rows = [("a", 1, 1, bad), ("a", 1, 1, bad), ("a", 1, 2, []), ("a", 1, 2, []), ("b", 2, 1, ["no_items"]), (None, 3, 1, [])]
    orders_seen = spark.createDataFrame(rows, "run_id string, response_id long, order_pos int, errors array<string>")
    report = reports.validation_report(orders_seen.withColumn("is_valid", F.size("errors") == 0))
    assert {tuple(r) for r in report.select("run_id", "code", "orders", "occurrences").collect()} == {
        ("a", "missing_address", 1, 2), ("a", "item_missing_code", 1, 4), ("a", "valid", 2, 2),
        ("b", "no_items", 1, 1), ("b", "valid", 0, 0), (None, "valid", 1, 1),
    }
    landed = land(spark, tmp_path, shop_responses=[fetched(1, "a", [])])
    plan = order_jobs.validation_report(spark, landed)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1


def test_run_summary_takes_more_totals_in_the_same_pass(spark, tmp_path):
    # Outcomes made up for the test: an order that comes twice, a run with nothing to list, an unnamed run and one without orders.
    rows = [("a", 2, 1, "A2", "error", None), ("a", 1, 1, "A1", "success", None), ("a", 1, 1, "A1", "success", None),
            ("b", 3, 1, "B1", "no_items", "item 1: quantity is not an integer"), (None, 4, 1, "N1", "success", None)]
    schema = "run_id string, response_id long, order_pos int, order_label string, outcome string, reject_reason string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/outcomes")
    fetch_runs = spark.createDataFrame([("a",), ("b",), ("c",), (None,)], "run_id string")
    labels = F.sort_array(F.collect_list(F.when(F.col("outcome") != "no_items", F.col("order_label"))))
    summary = outbound.run_summary(fetch_runs, spark.read.parquet(f"{tmp_path}/outcomes"), processed=labels)
    assert {r.run_id: (r.fetched, r.normalized, r.succeeded, r.failed, r.processed) for r in summary.collect()} == {
        "a": (3, 3, 2, 1, ["A1", "A1", "A2"]), "b": (1, 0, 0, 1, []), "c": (0, 0, 0, 0, None), None: (0, 0, 0, 0, None),
    }
    assert summary._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1


def test_run_report_lists_orders_of_odd_runs(spark, tmp_path):
    # Orders made up for the test: run a has one that was sent and one without items, run b none at all.
    item = [{"productCode": "P1", "totalPrice": 5}]
    landed = land(
        spark, tmp_path / "in", sku_mappings=mapping(P1="7"), send_receipts=[receipt(1, "A2", run_id="a")],
        shop_responses=[fetched(2, "a", [{"orderNo": "A3", "items": item}]), fetched(1, "a", [{"orderNo": "A1"}, {"orderNo": "A2", "items": item}]), fetched(3, "b", [])],
    )
    report = {r.run_id: r for r in runs.write_run_artifacts(spark, landed, out_dir=str(tmp_path / "out")).collect()}
    assert (report["a"].fetched, report["a"].succeeded, report["a"].errors, report["a"].processed) == (3, 1, ["A1", "A3"], ["A2", "A3"])
    assert (report["b"].fetched, report["b"].errors, report["b"].processed) == (0, [], [])
