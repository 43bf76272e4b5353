"""One shipment list over all flows, against the single flows' own jobs."""

from __future__ import annotations

from collections import defaultdict

import pytest

from orderflow.plans import flat, orders, shipments, workbooks
from orderflow.sources.tables import read_table
from tests.landed import fetched, land, mapping

HEADER = ["주문번호", "수령자명", "수량", "SKU"]


def sheet(file_name, *rows):
    return [{"file_name": file_name, "sheet_name": "s", "row_num": at, "cells": cells} for at, cells in enumerate([HEADER, *rows], 1)]


def test_each_order_ships_from_one_place(spark, tmp_path):
    def order(number, *codes, status="PAY_DONE", **more):
        return {"orderNo": number, "orderStatusType": status, "items": [{"productCode": c, "quantity": 2} for c in codes], **more}

    landed = land(
        spark, tmp_path / "landed", sku_mappings=mapping(A="901") + mapping("workflow", F="902"),
        shop_responses=[
            fetched(1, "r1", [order("N1", "A", "B", address1="1 Road", address2="Flat 2"), order("N2", "A"), order("N3"), order("", "A")]),
            fetched(2, "r2", [order(" N1　", "C"), order("N2", "A", status="CANCEL_DONE"), order("N1")]),
            fetched(3, "r3", {"data": [{"orderNo": "N2"}, {"orderNo": "N3", "optionCode": "F"}, {"orderNo": "N4", "orderCnt": 3}]}, endpoint="flat_orders"),
            fetched(4, "r4", {"data": [{"orderNo": "N4", "orderCnt": 4}, {"receiverName": "without number"}]}, endpoint="flat_orders", at=1),
        ],
        export_cells=sheet("a.xlsx", ["N5", "Old", "1", "A"]) + sheet("b.xlsx", ["N5", "New", "1", "A"], ["N4", "", "9", "A"], ["N5", "New", "7", "Z"], ["", "Nobody", "1", "A"]),
    )
    out = str(tmp_path / "out")
    got = sorted((r.order_no, r.line_no, r.flow, r.flow_count, r.name, r.address, r.sku, r.quantity) for r in shipments.combined_shipments(spark, landed, out).collect())
    assert got == [
        ("N1", 1, "api", 1, "", "", "C", "2"), ("N3", 1, "flat", 1, None, "", "902", "1"), ("N4", 1, "flat", 2, None, "", "", "3"),
        ("N5", 1, "workbook", 1, "New", None, "901", "1"), ("N5", 2, "workbook", 1, "New", None, "Z", "7"),
    ]
    assert spark.read.parquet(f"{out}/rejects").count() == 3


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_agrees_with_the_single_flows(spark, request, tmp_path, folder):
    data = request.getfixturevalue(folder)
    fetched_at = {r.response_id: r.fetched_at for r in read_table(spark, data, "shop_responses").select("response_id", "fetched_at").collect()}
    statuses = {(r.response_id, r.order_pos): r.status for r in orders.unwrap_order_responses(spark, data, str(tmp_path / "unwrapped")).collect()}
    heads = {(r.response_id, r.order_pos): r for r in orders.normalize_orders(spark, data).collect()}
    found: dict = defaultdict(lambda: defaultdict(lambda: defaultdict(list)))

    def add(number, flow, place, line, *goods):
        if number is not None and number.strip():
            found[number.strip()][flow][place].append((line, goods))

    for r in orders.normalize_items(spark, data).collect():
        at = (r.response_id, r.order_pos)
        h = heads[at]
        add(h.order_no, "api", (fetched_at[r.response_id], *at), r.item_pos, h.recipient_name, h.recipient_phone, h.zip_code,
            " ".join(x for x in (h.address1, h.address2) if x), r.product_code, str(r.quantity), h.delivery_memo)
    for r in flat.flat_shipments(spark, data).collect():
        add(r.order_no, "flat", (fetched_at[r.response_id], r.response_id, r.order_pos), 1, r.name, r.phone, r.zip, r.address, r.sku, str(r.qty), r.memo)
    for r in workbooks.workbook_export(spark, data, out_dir=str(tmp_path / "export")).collect():
        add(r.order_no, "workbook", r.file_name, r.row_num, r.name, r.phone, r.zip_code, r.address, r.warehouse_sku, r.quantity, r.memo)
    expected = set()
    for number, flows in found.items():
        flow = min(flows)  # the flows' names happen to sort by priority
        place = max(flows[flow])
        if flow != "api" or statuses[place[1:]] in (None, "PAY_DONE"):
            expected |= {(number, n, flow, len(flows), *goods) for n, (_, goods) in enumerate(sorted(flows[flow][place], key=lambda x: x[0]), 1)}
    got = [tuple(r) for r in shipments.combined_shipments(spark, data, str(tmp_path / "out")).collect()]
    assert len(got) == len(set(got)) and set(got) == expected and {r[2] for r in got} == {"api", "flat", "workbook"}
