"""Sinks round-trip: CSV with a byte-order mark, workbooks, outbox receipts and run folders."""

from __future__ import annotations

import glob
import os
import tempfile

from orderflow.plans import runs, workbooks
from orderflow.sinks.files import write_csv_with_bom
from orderflow.sinks.outbox import deliver
from orderflow.sources.xlsx import read_workbooks
from tests.conftest import assert_same_rows, rows_of


def test_csv_keeps_values_and_starts_with_bom(spark):
    df = spark.createDataFrame([(" A ", "001"), ("B", ""), ("C", "12.0")], "source_sku STRING, target_sku STRING")
    out = tempfile.mkdtemp(prefix="orderflow-csv-")
    back = write_csv_with_bom(df, f"{out}/csv", ("SKU", "그룹"))
    assert_same_rows(rows_of(back), rows_of(df), "csv round trip")
    files = glob.glob(f"{out}/csv/part-*.csv")
    assert len(files) == 1
    with open(files[0], "rb") as fh:
        assert fh.read().startswith("﻿SKU,그룹".encode("utf-8"))


def test_export_sku_csv_identity_round_trip(spark, small_dir):
    from orderflow.plans import orders

    back = runs.export_sku_csv(spark, small_dir, source="sheet", policy="identity", out_dir=tempfile.mkdtemp())
    dim = orders.build_sku_dimension(spark, small_dir, "sheet", "identity")
    assert_same_rows(rows_of(back), rows_of(dim, ["source_sku", "target_sku"]), "export_sku_csv")


def test_workbooks_round_trip(spark, small_dir):
    out = tempfile.mkdtemp(prefix="orderflow-wb-")
    manifest = workbooks.export_workbooks(spark, small_dir, max_rows=7, out_dir=out)
    rows = workbooks.workbook_export(spark, small_dir, out_dir=tempfile.mkdtemp())
    assert manifest.agg({"row_count": "sum"}).first()[0] == rows.count()
    assert manifest.agg({"row_count": "max"}).first()[0] <= 7
    cells = read_workbooks(spark, f"{out}/workbooks")
    data = cells.where("row_num > 1")
    assert data.count() == rows.count()
    header = cells.where("row_num = 1").first().cells
    assert header == workbooks.TEMPLATE_COLUMNS


def test_outbox_failures_do_not_stop_others_and_rerun_sends_nothing(spark):
    outbox = spark.createDataFrame(
        [("warehouse", f"K{i}", "{}") for i in range(6)], "target STRING, message_key STRING, payload STRING"
    )

    def sender(target, key, payload):
        # Made-up transport for the test: K1 answers falsy, K2 raises, the rest succeed.
        if key == "K1":
            return {}
        if key == "K2":
            raise RuntimeError("connection reset")
        return {"result": True}

    receipts = deliver(outbox, sender, "run-1")
    path = tempfile.mkdtemp(prefix="orderflow-rcpt-")
    receipts.write.mode("overwrite").parquet(path)
    saved = spark.read.parquet(path)
    outcomes = {r.message_key: r.outcome for r in saved.collect()}
    assert outcomes == {"K0": "ok", "K1": "falsy", "K2": "error", "K3": "ok", "K4": "ok", "K5": "ok"}
    again = deliver(outbox, sender, "run-2", saved)
    assert sorted(r.message_key for r in again.collect()) == ["K1", "K2"]


def test_intake_second_run_returns_nothing(spark, small_dir):
    from orderflow.plans import intake

    out = tempfile.mkdtemp(prefix="orderflow-intake-")
    first = intake.intake_ledger_rows(spark, small_dir, out_dir=out)
    assert first.count() > 0
    assert intake.intake_ledger_rows(spark, small_dir, out_dir=out).count() == 0
    snapshots = spark.read.parquet(f"{out}/ledger_snapshot")
    assert snapshots.select("snapshot_id").distinct().count() == 2


def test_staged_send_then_rerun_sends_nothing(spark, small_dir):
    out = tempfile.mkdtemp(prefix="orderflow-staged-")
    first = runs.staged_fulfilment(spark, small_dir, sender=lambda t, k, p: {"result": True}, out_dir=out)
    n = first.count()
    assert n > 0
    again = runs.staged_fulfilment(spark, small_dir, sender=lambda t, k, p: {"result": True}, out_dir=out)
    assert again.where("trim(company_order_id) <> ''").count() == 0


def test_stage_orders_replaces_a_rerun(spark, small_dir):
    out = tempfile.mkdtemp(prefix="orderflow-stage-")
    a = runs.stage_orders(spark, small_dir, out_dir=out).count()
    b = runs.stage_orders(spark, small_dir, out_dir=out).count()
    assert a == b
    assert os.path.isdir(f"{out}/manifest")
