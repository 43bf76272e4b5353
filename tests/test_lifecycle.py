"""Ledger versions give back every snapshot, and orders are followed from fetch to shipping."""

from __future__ import annotations

import datetime as dt

import pytest

from orderflow.operators.history import ledger_versions, snapshot_from_history
from orderflow.plans import flat, monitor, orders
from tests.landed import fetched, land, minute, receipt


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_every_snapshot_comes_back(spark, request, tmp_path, folder):
    data = request.getfixturevalue(folder)
    rows = {(r.sheet_id, r.snapshot_id, r.row_num): r.cells for r in spark.read.parquet(f"{data}/ledger_snapshots.parquet").collect()}
    versions = monitor.ledger_history(spark, data, str(tmp_path / "out")).collect()
    snapshots = {(sheet, snapshot) for sheet, snapshot, _ in rows}
    back = {(v.sheet_id, s, v.row_num): v.cells for v in versions for sheet, s in snapshots
            if sheet == v.sheet_id and v.first_snapshot <= s <= v.last_snapshot}
    assert back == rows and len(versions) < len(rows)


def test_versions_end_with_changes_and_gaps(spark):
    cells = {0: ["a", None], 2: ["a", None], 3: ["a", ""], 5: ["a", None], 9: ["a", None]}
    rows = [("s", at, minute(at), 1, x) for at, x in cells.items()]
    rows += [("s", at, minute(at), 2, ["b"]) for at in (0, 2, 5)] + [("t", 9, minute(9), 1, [])] + rows[:2]
    ledger = spark.createDataFrame(rows, "sheet_id string, snapshot_id long, taken_at timestamp, row_num long, cells array<string>")
    history = ledger_versions(ledger)
    got = sorted((r.sheet_id, r.row_num, r.first_snapshot, r.last_snapshot, r.valid_from, r.is_current, r.cells) for r in history.collect())
    assert got == [
        ("s", 1, 0, 2, minute(0), False, ["a", None]), ("s", 1, 3, 3, minute(3), False, ["a", ""]), ("s", 1, 5, 9, minute(5), True, ["a", None]),
        ("s", 2, 0, 2, minute(0), False, ["b"]), ("s", 2, 5, 5, minute(5), False, ["b"]), ("t", 1, 9, 9, minute(9), True, []),
    ]
    assert {(r.row_num, tuple(r.cells)) for r in snapshot_from_history(history, "s", 5).collect()} == {(1, ("a", None)), (2, ("b",))}


def update(update_id, order_no, status, tracking_no=None, at=None):
    return {"update_id": update_id, "client_order_no": order_no, "outbound_id": f"o{order_no}", "status": status, "tracking_no": tracking_no,
            "updated_at": minute(update_id if at is None else at), "received_at": minute(update_id)}


def test_stages_of_orders(spark, tmp_path):
    listed = [{"orderNo": f"N{at}", "orderStatusType": "PAY_DONE"} for at in range(1, 7)]
    landed = land(
        spark, tmp_path,
        shop_responses=[
            fetched(1, "r1", listed), fetched(2, "r2", {"data": [{"order_no": "N1", "orderStatusType": "CANCEL_DONE"}, {"name": "without number"}]}),
            fetched(3, "r3", {"data": [{"orderNo": "N2"}, {"orderNo": "F1"}, {"orderNo": ""}]}, endpoint="flat_orders", at=0),
        ],
        send_receipts=[receipt(1, "N2", "error"), receipt(2, "N3", "falsy"), receipt(3, "N3"), receipt(4, "N3"), receipt(5, "N4", target="chat"),
                       receipt(6, "OTHER")],
        tracking_feed=[update(1, "N5", "RECEIVED"), update(2, "N5", "PICKING"), update(3, "N6", "SHIPPED", "T1"), update(4, "N6", "SHIPPED", at=2),
                       update(5, "OTHER", "SHIPPED")],
    )
    got = {r.order_no: tuple(r)[1:] for r in orders.order_lifecycle(spark, landed).collect()}
    assert got == {
        "N1": (minute(1), "CANCEL_DONE", 0, None, None, None, None, "not_sent"),
        "N2": (minute(0), "PAY_DONE", 1, None, None, None, None, "failed"),
        "N3": (minute(1), "PAY_DONE", 3, minute(3), None, None, None, "accepted"),
        "N4": (minute(1), "PAY_DONE", 0, None, None, None, None, "not_sent"),
        "N5": (minute(1), "PAY_DONE", 0, None, "PICKING", None, None, "in_warehouse"),
        "N6": (minute(1), "PAY_DONE", 0, None, "SHIPPED", "T1", minute(2), "shipped"),
        "F1": (minute(0), None, 0, None, None, None, None, "not_sent"),
    }


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_lifecycle_agrees_with_the_single_jobs(spark, request, folder):
    data = request.getfixturevalue(folder)
    got = {r.order_no: r for r in orders.order_lifecycle(spark, data).collect()}
    listed = [r for r in orders.unwrap_order_responses(spark, data).collect() if r.order_no is not None]
    flat_numbers = {r.order_no for r in flat.flat_shipments(spark, data).collect()} - {None}
    assert set(got) == {r.order_no for r in listed} | flat_numbers
    newest = {r.order_no: r.status for r in sorted(listed, key=lambda r: (r.fetched_at, r.response_id, r.order_pos))}
    state = {r.client_order_no: r for r in flat.tracking_latest(spark, data).collect()}
    for number, row in got.items():
        assert row.shop_status == newest.get(number) and isinstance(row.first_fetched_at, dt.datetime)
        assert (row.warehouse_status, row.tracking_no) == ((state[number].status, state[number].tracking_no) if number in state else (None, None))
    assert {"shipped", "accepted", "failed"} <= {r.stage for r in got.values()}
