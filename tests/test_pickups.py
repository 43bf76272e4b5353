"""Pickups from request to arrival, carrier bookings, and shipments to stop."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest

from orderflow.plans import intake, orders, runs
from tests.landed import fetched, land, mapping, minute, receipt
from tests.test_intake_recovery import posted, request


def box(row, name, phone, desired="3/9", arrived="", tracking="", address="1 Road"):
    cells = ["", name, phone, "04524", address, "9", "", "3/2", desired, "", "", arrived, tracking]
    return {"sheet_id": "w1", "snapshot_id": 3, "taken_at": minute(0), "row_num": row, "cells": cells}


def test_pickups_by_stage(spark, tmp_path):
    landed = land(
        spark, tmp_path,
        chat_events=[posted(1, "e1", request("Kim", "1", 2), request("Lee", "2"), request("Cho", "3")), posted(2, "e1", request("Kim", "1", 2)),
                     posted(3, "e3", request("Kim", "1", -1), request("Han", "4"), request("Seo", "5"))],
        request_ledger=[box(1, "name", "2"), box(2, "Kim", " 1 ", tracking=" T2 "), box(3, "Kim", "1", tracking="T1"), box(4, "Lee", "2", arrived="O"),
                        box(5, "Cho", "3"), box(6, "Han", "4", arrived="Y"), box(7, "Han", "4"), box(8, "Nobody", "9"),
                        {**box(9, "Seo", "5"), "snapshot_id": 2}],
    )
    got = {r.phone: tuple(r)[3:] for r in intake.pickup_lifecycle(spark, landed).collect()}
    assert got == {
        "1": (minute(1), 2, 2, ["T1", "T2"], 0, "under_way"), "2": (minute(1), 1, 1, [], 1, "arrived"), "3": (minute(1), 1, 1, [], 0, "waiting"),
        "4": (minute(3), 1, 2, [], 1, "under_way"), "5": (minute(3), 1, 0, [], 0, "not_in_ledger"),
    }


def test_bookings_hold_every_open_box_once(spark, tmp_path):
    rows = [box(1, "name", "phone"), box(2, "Kim", "1", "2026-03-09"), box(3, "K.", "1 ", "2026.3.9"), box(4, "Kim", "1", ""), box(5, "Lee", "2", arrived="O"),
            box(6, "Cho", "3", tracking="T"), box(7, "", "4"), box(8, "Han", ""), box(9, "Kim", "1", "2026-03-09", address="2 Road")]
    out = str(tmp_path / "out")
    got = intake.book_pickups(spark, land(spark, tmp_path, request_ledger=rows), out).collect()
    assert sorted((r.address, r.desired_date, r.name, r.boxes, [x.row_num for x in r.ledger_rows]) for r in got) == [
        ("1 Road", "", "Kim", 1, [4]), ("1 Road", "2026-03-09", "Kim", 2, [2, 3]), ("2 Road", "2026-03-09", "Kim", 1, [9])]
    assert spark.read.parquet(f"{out}/carrier_outbox").count() == 3


def test_shipments_to_stop(spark, tmp_path):
    def order(number, status="PAY_DONE", code="A1"):
        return {"orderNo": number, "orderStatusType": status, "items": [{"productCode": code, "totalPrice": 1}]}

    def accepted(at, key, outbound):
        return receipt(at, key, response=json.dumps({"outboundId": outbound}))

    detail = {"endpoint": "order_detail"}
    landed = land(
        spark, tmp_path / "landed", sku_mappings=mapping(A1="901"),
        shop_responses=[
            fetched(1, "r1", [order("N1"), order("N2"), order("N3"), order("N4", code="Z"), order("N5"), order("N6", "CANCEL_DONE")]),
            fetched(2, "r2", [order("N4", code="Z"), order("N2", "CANCEL_DONE")]), fetched(3, "", {"orderStatusType": "CANCEL_DONE"}, request_key="N1", **detail),
            fetched(4, "", {"orderStatusType": "PAY_DONE"}, request_key="N2", **detail),
        ],
        send_receipts=[accepted(1, "N1", "o1"), accepted(2, "N2", "o2"), accepted(3, "N3", "o4"), accepted(4, "N3", "o3"), accepted(5, "N4", None),
                       accepted(6, "N5", "o5"), accepted(7, "N5", "o5"), receipt(8, "N6", "error"), receipt(9, "GONE", response="x"), receipt(10, "GONE")],
        tracking_feed=[{"update_id": at, "client_order_no": no, "outbound_id": "o", "status": status, "updated_at": minute(at), "received_at": minute(at)}
                       for at, no, status in ((1, "N5", "SHIPPED"), (2, "N3", "PACKED"))],
    )
    out = str(tmp_path / "out")
    got = {r.order_no: tuple(r)[1:] for r in runs.stop_wrong_shipments(spark, landed, out_dir=out).collect()}
    assert got == {
        "N1": (1, ["o1"], "CANCEL_DONE", True, 0, None), "N3": (2, ["o3", "o4"], "PAY_DONE", False, 0, "PACKED"),
        "N4": (1, [], "PAY_DONE", False, 1, None), "GONE": (2, [], None, False, 0, None),
    }
    assert {r.message_key for r in spark.read.parquet(f"{out}/warehouse_outbox").collect()} == {f"hold:{no}" for no in got}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_stopped_orders_of_the_landed_tables(spark, request, folder):
    data = request.getfixturevalue(folder)
    twice = {r.message_key for r in orders.duplicate_shipments(spark, data).collect()}
    newest, lines = {}, defaultdict(int)
    for r in sorted(orders.unwrap_order_responses(spark, data).collect(), key=lambda r: (r.fetched_at, r.response_id, r.order_pos)):
        newest[r.order_no] = (r.response_id, r.order_pos)
    for r in orders.outbound_lines(spark, data).where("is_default_goods").collect():
        lines[r.response_id, r.order_pos] += 1
    shipped = {r.client_order_no for r in spark.read.parquet(f"{data}/tracking_feed.parquet").where("status = 'SHIPPED'").collect()}
    sent = {r.message_key for r in spark.read.parquet(f"{data}/send_receipts.parquet").where("target = 'warehouse' and outcome = 'ok'").collect()}
    got = {r.order_no: r for r in runs.stop_wrong_shipments(spark, data).collect()}
    expected = {no for no in sent - shipped if no in twice or lines.get(newest.get(no), 0)}
    assert expected <= set(got) <= sent - shipped
    assert {no for no, r in got.items() if not r.is_cancelled} <= expected
    assert all(r.default_lines == lines.get(newest.get(no), 0) for no, r in got.items())
