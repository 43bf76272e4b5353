"""Sending orders to the warehouse: nothing twice, and everything that failed again with its real body."""

from __future__ import annotations

import json
from collections import Counter
from pathlib import Path

import pytest

from orderflow.plans import runs
from orderflow.sinks import outbox
from tests.landed import fetched, land, mapping, minute, receipt


class Log:
    """A sender that notes what it gets in a file, as tasks run in other processes."""

    def __init__(self, path, failing=()):
        self.path, self.failing = str(path), set(failing)

    def __call__(self, target, key, payload):
        with open(self.path, "a", encoding="utf-8") as file:
            file.write(json.dumps([target, key, payload]) + "\n")
        if key in self.failing:
            raise RuntimeError("no answer")
        return {"result": True}

    def sent(self):
        path = Path(self.path)
        return [json.loads(line) for line in path.read_text(encoding="utf-8").splitlines()] if path.exists() else []


def order(number, *items, **more):
    """An order made up for the test."""
    return {"orderNo": number, "orderStatusType": "PAY_DONE", "customerName": "Kim", "items": list(items), **more}


@pytest.mark.parametrize("as_of", [None, "2020-01-01 00:00:00", "2026-03-02 13:05:00", "2100-01-01 00:00:00"])
def test_a_second_send_step_sends_nothing(spark, small_dir, tmp_path, as_of):
    log, out = Log(tmp_path / "sent"), str(tmp_path / "out")
    first = runs.staged_fulfilment(spark, small_dir, as_of=as_of, sender=log, out_dir=out)
    keys = Counter(key for _, key, _ in log.sent())
    assert keys and max(keys.values()) == 1 and {r.company_order_id for r in first.collect()} - {""} <= set(keys)
    again = runs.staged_fulfilment(spark, small_dir, as_of=as_of, sender=log, out_dir=out)
    assert again.where("company_order_id <> ''").count() == 0
    assert Counter(key for _, key, _ in log.sent()) == keys


def test_receipts_are_stored_batch_by_batch(spark, tmp_path, monkeypatch):
    rows = spark.createDataFrame([("warehouse", f"k{at}", "{}") for at in range(100)], "target string, message_key string, payload string")
    log, path, whole, writes = Log(tmp_path / "sent"), str(tmp_path / "receipts"), outbox.write_parquet, []

    def stop_later(df, target, mode="overwrite", **more):
        if target == path:
            writes.append(target)
            if len(writes) == 4:
                raise RuntimeError("stopped")
        whole(df, target, mode, **more)

    with monkeypatch.context() as patch:
        patch.setattr(outbox, "write_parquet", stop_later)
        with pytest.raises(RuntimeError, match="stopped"):
            outbox.deliver_and_store(rows, path, log, batch_messages=10)
    early = len(log.sent())
    assert 10 <= early < 60
    receipts = outbox.deliver_and_store(rows, path, log, batch_messages=10)
    assert Counter(key for _, key, _ in log.sent()) == Counter(f"k{at}" for at in range(100))
    assert receipts.count() == 100


def test_failed_orders_go_out_again_with_their_latest_body(spark, tmp_path):
    item = {"productCode": "A1", "productName": "tea", "quantity": 2, "totalPrice": 3000}
    landed = land(
        spark, tmp_path / "landed",
        shop_responses=[
            fetched(1, "r1", {"orders": [order("N1", {**item, "totalPrice": 1}), order("N2", item), order("N3", item)]}),
            fetched(2, "r2", [order("N1", item, {**item, "productCode": "B2"}), order("N4", item, orderStatusType="CANCEL_DONE"), order("N5")]),
            fetched(3, "r3", {"data": [{"order_no": "N6", "items": [item]}, order(77, item)]}),
            fetched(4, "r4", "<html>busy</html>", http_status=502),
        ],
        sku_mappings=mapping(A1="901"),
        send_receipts=[
            receipt(1, "N1", "error", error="timeout"), receipt(2, "N1", "falsy"), receipt(3, "N2", "error"), receipt(4, "N2"),
            receipt(5, "N4", "falsy"), receipt(6, "N5", "falsy"), receipt(7, "N6", "error", error="x"), receipt(8, "77", "falsy"),
            receipt(9, "GONE", "error"), receipt(10, "N3", "error", target="gateway"),
            receipt(11, "N9", "falsy"), receipt(12, "N9", "error", error="later id", attempted_at=minute(11)),
        ],
    )
    log, out = Log(tmp_path / "sent", failing={"77"}), str(tmp_path / "out")
    got = {r.order_no: r for r in runs.resend_failed_orders(spark, landed, "2026-03-02 09:00:00", "memo: ", log, out).collect()}
    assert set(got) == {"N1", "N4", "N5", "N6", "77", "GONE", "N9"}
    first = got["N1"]
    assert (first.attempts, first.last_attempt_at, first.last_outcome, first.last_error) == (2, minute(2), "falsy", None)
    assert (first.response_id, first.order_pos, first.line_count) == (2, 1, 2)
    lines = json.loads(first.body)
    assert [(x["companyOrderId"], x["companyMemo"], x["orderAt"], x["price"]) for x in lines] == 2 * [("N1", "memo: tea", "2026-03-02 09:00:00", 3000)]
    assert lines[0]["goodsId"] == 901 != lines[1]["goodsId"]
    for key in ("N4", "N5", "N6", "GONE", "N9"):  # cancelled, without items, under another name, unknown
        row = got[key]
        assert (row.response_id, row.order_pos, row.line_count, row.body) == (None, None, 0, None)
    assert (got["N9"].last_outcome, got["N9"].last_error) == ("error", "later id")
    assert sorted((target, key, payload) for target, key, payload in log.sent()) == [("warehouse", "77", got["77"].body), ("warehouse", "N1", first.body)]

    again = {r.order_no: r for r in runs.resend_failed_orders(spark, landed, sender=Log(tmp_path / "again"), out_dir=out).collect()}
    assert set(again) == set(got) - {"N1"} and again["77"].attempts == 2 and again["77"].last_error == "RuntimeError: no answer"
    assert set(r.order_no for r in runs.resend_failed_orders(spark, landed, out_dir=out).collect()) == set(got) - {"N1", "77"}


def test_outbox_holds_the_same_bodies(spark, small_dir, tmp_path):
    log = Log(tmp_path / "sent")
    receipts = runs.deliver_outbox(spark, small_dir, log, str(tmp_path / "out")).collect()
    listed = runs.resend_failed_orders(spark, small_dir, out_dir=str(tmp_path / "other")).where("body is not null").collect()
    assert Counter(key for _, key, _ in log.sent()) == Counter(r.message_key for r in receipts) == Counter(r.order_no for r in listed)
    assert listed and all(json.loads(payload) for _, _, payload in log.sent())


def test_restaged_run_without_orders_keeps_no_rows(spark, tmp_path):
    item = {"productCode": "A1", "totalPrice": 1}
    out = str(tmp_path / "out")
    landed = land(spark, tmp_path / "landed", shop_responses=[fetched(1, "r1", [order("N1", item)]), fetched(2, "r2", [order("N2", item)])])
    assert {(r.order_no, r.is_latest) for r in runs.stage_orders(spark, landed, out).collect()} == {("N1", False), ("N2", True)}
    landed = land(spark, tmp_path / "landed", shop_responses=[fetched(1, "r1", [order("N1", item), order("N3", item)]), fetched(2, "r2", {"orders": []})])
    assert {(r.order_no, r.is_latest) for r in runs.stage_orders(spark, landed, out).collect()} == {("N1", False), ("N3", False)}
