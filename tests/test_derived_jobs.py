"""Lookups, reports, notices and requests, each worked out in plain Python from the rows of the job before it."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter, defaultdict
from functools import cache

import pytest

from orderflow.plans import flat, intake, monitor, orders, workbooks
from tests.conftest import assert_same_rows, rows_of

SHOP_TIME = re.compile(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d")


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def rows(spark, data):
    """The rows of a job, collected once."""

    @cache
    def collect(job, **more):
        return job(spark, data, **more).collect()

    return collect


def key(r):
    return r.response_id, r.order_pos


def money(x):
    return round(float(x), 6)


def test_order_totals(spark, data, rows):
    total = {key(r): 0.0 for r in rows(orders.normalize_orders)}
    for r in rows(orders.normalize_items):
        total[key(r)] += r.total_price
    assert_same_rows(rows_of(orders.order_totals(spark, data)), Counter((*k, money(v)) for k, v in total.items()), "order_totals")


def test_sku_lookup(spark, data, rows):
    for policy, source in (("strict", orders.first_nonempty_mapping(spark, data)), ("trimmed", orders.build_sku_dimension(spark, data, "workflow", "trimmed"))):
        target = {r.source_sku: r.target_sku for r in source.collect()}
        want = Counter()
        for r in rows(orders.normalize_items):
            found = target.get(r.original_code) if policy == "strict" else target.get(r.original_code.strip()) or None
            want[(*key(r), r.item_pos, r.original_code, r.original_code if found is None else found, found is not None)] += 1
        assert_same_rows(rows_of(orders.sku_lookup(spark, data, policy)), want, policy)


def test_filter_paid_orders(spark, data, rows):
    listed = {key(r): r for r in rows(orders.unwrap_order_responses)}
    got = orders.filter_paid_orders(spark, data).collect()
    parsed = {key(r): r for r in rows(orders.order_timestamp)}
    assert got and all(listed[key(r)].status == "PAY_DONE" and listed[key(r)].order_no == r.order_no for r in got)
    assert all(parsed[key(r)].formatted == f"{r.order_at:%Y-%m-%d %H:%M:%S}" for r in got)
    times = sorted(r.order_at for r in got)
    low, high = times[len(times) // 4], times[3 * len(times) // 4]
    inside = Counter(key(r) for r in got if low <= r.order_at <= high)
    assert Counter(key(r) for r in orders.filter_paid_orders(spark, data, lo=low, hi=high).collect()) == inside


def test_json_payloads(rows):
    fields = {"companyOrderId": "company_order_id", "companyMemo": "company_memo", "orderAt": "order_at", "receiverName": "receiver_name",
              "receiverPhone": "receiver_phone", "receiverAddress": "receiver_address", "receiverZipcode": "receiver_zipcode",
              "receiverMemo": "receiver_memo", "price": "price", "goodsId": "goods_id"}
    as_of = "2026-09-01 13:30:00"
    batches = defaultdict(list)
    for r in sorted(rows(orders.outbound_lines, as_of=as_of), key=lambda r: (*key(r), r.item_pos)):
        batches[key(r)].append({wire: r[name] for wire, name in fields.items()})
    got = {key(r): r for r in rows(orders.json_payloads, as_of=as_of)}
    assert {k: json.loads(r.body) for k, r in got.items()} == batches and batches
    assert all(r.idempotency_key == (batches[k][0]["companyOrderId"].strip() and batches[k][0]["companyOrderId"] or f"ORDER_{k[1]}") for k, r in got.items())


def test_error_sample(spark, data, rows):
    failed = defaultdict(list)
    for r in sorted(rows(orders.order_outcomes), key=key):
        if r.outcome != "success":
            failed[r.run_id].append(r)
    want = Counter((run, at, *key(r), r.order_label, r.outcome) for run, found in failed.items() for at, r in enumerate(found[:3], 1))
    assert_same_rows(rows_of(orders.error_sample(spark, data, 3)), want, "error_sample")


def test_unmapped_sku_report(rows):
    lines = [r for r in rows(orders.outbound_lines) if r.is_default_goods]
    got = rows(orders.unmapped_sku_report)
    fetched = {r.response_id: r.fetched_at for r in rows(orders.unwrap_order_responses)}
    assert sum(r.lines for r in got) == len(lines) > 0 and len({r.code for r in got}) == len(got)
    assert {r.code for r in got} == {r.code for r in rows(orders.goods_id_lookup) if r.is_default_goods}
    assert min(r.first_fetched_at for r in got) == min(fetched[r.response_id] for r in lines)
    assert all(r.orders <= r.lines and r.first_fetched_at <= r.last_fetched_at for r in got)


def test_buyer_order_summary(spark, data, rows):
    buyers = defaultdict(list)
    for r in rows(orders.normalize_orders):
        if (r.customer_phone or "").strip():
            buyers[r.customer_phone].append(r)
    want = Counter(
        (phone, len(x), len({r.order_no for r in x if (r.order_no or "").strip()}), sum(r.item_count for r in x), money(sum(r.total_amount for r in x)))
        for phone, x in buyers.items()
    )
    assert_same_rows(rows_of(orders.buyer_order_summary(spark, data)), want, "buyer_order_summary")


def test_daily_sku_demand(spark, data, rows):
    day = {key(r): dt.date.fromisoformat(r.order_date[:10]) if SHOP_TIME.fullmatch(r.order_date or "") else None for r in rows(orders.normalize_orders)}
    demand = defaultdict(list)
    for r in rows(orders.normalize_items):
        demand[r.product_code, day[key(r)]].append(r)
    want = Counter((*k, len(x), sum(r.quantity for r in x), money(sum(r.total_price for r in x)), len({key(r) for r in x})) for k, x in demand.items())
    assert_same_rows(rows_of(orders.daily_sku_demand(spark, data)), want, "daily_sku_demand")


def test_remap_sku_column(spark, data, rows):
    target = {r.source_sku: r.target_sku for r in orders.build_sku_dimension(spark, data, "sheet", "identity").collect()}
    want = Counter()
    for r in rows(workbooks.workbook_rows):
        column = next((c for c in ("SKU", "상품코드", "상품번호", "옵션코드") if c in r.record), None)
        if column:
            cell = r.record[column]
            new = target.get(cell, cell)
            want[r.file_name, r.row_num, column, cell, new, r.record.get(workbooks.C.WAREHOUSE_SKU_COLUMN, new)] += 1
    assert want
    assert_same_rows(rows_of(workbooks.remap_sku_column(spark, data)), want, "remap_sku_column")


def test_first_page_orders(spark, data, rows):
    runs = {r.response_id: r.run_id for r in spark.read.parquet(f"{data}/shop_responses.parquet").select("response_id", "run_id").collect()}
    pages = defaultdict(list)
    for r in sorted(rows(flat.flat_shipments), key=key):
        pages[runs[r.response_id]].append(r)
    want = Counter((run, at, *key(r), r.order_no) for run, found in pages.items() for at, r in enumerate(found, 1) if 3 < at <= 6)
    assert_same_rows(rows_of(flat.first_page_orders(spark, data, 3, 1)), want, "first_page_orders")


def test_tracking_updates_and_flat_run(spark, data, rows, tmp_path):
    numbers = {}
    for r in sorted(spark.read.parquet(f"{data}/tracking_feed.parquet").collect(), key=lambda r: (r.updated_at, r.update_id)):
        if (r.tracking_no or "").strip():
            numbers[r.client_order_no] = r.tracking_no
    shipments = rows(flat.flat_shipments)
    want = Counter((no, numbers[no], "CJ", "DELIVERY_PREPARE") for no in {r.order_no for r in shipments} & set(numbers))
    assert_same_rows(rows_of(flat.tracking_updates(spark, data)), want, "tracking_updates")

    runs = {r.response_id: r.run_id for r in spark.read.parquet(f"{data}/shop_responses.parquet").select("response_id", "run_id").collect()}
    run = runs[shipments[0].response_id]
    mine = [r for r in shipments if runs[r.response_id] == run]
    out = str(tmp_path / "out")
    assert Counter(map(tuple, flat.flat_shipment_run(spark, data, run, out_dir=out).collect())) == Counter(map(tuple, mine))
    assert spark.read.parquet(f"{out}/report").first().uploads == len(mine) == spark.read.parquet(f"{out}/receipts").count()
    flat.flat_shipment_run(spark, data, run, out_dir=out)
    assert spark.read.parquet(f"{out}/receipts").count() == len(mine)  # nothing is sent twice
    bodies = [json.loads(r.payload)["orders"][0] for r in spark.read.parquet(f"{out}/requests").collect()]
    assert Counter((b["clientOrderNo"], b["sku"], b["qty"]) for b in bodies) == Counter((r.order_no, r.sku, r.qty) for r in mine)


def test_staff_notices(rows):
    changes = {(r.sheet_id, r.kind, r.row_num, r.value): r for r in rows(monitor.enrich_changes)}
    got = rows(monitor.staff_notices)
    assert len(got) == len(changes) > 0
    for r in got:
        change = changes[r.sheet_id, r.kind, r.row_num, r.value]
        assert r.short_row == (r.kind == "M" and change.width < 9) and r.snapshot_id == change.snapshot_id
        assert r.value in r.message and (r.short_row or (change.name or "") in r.message)


def test_customer_notices(spark, data, rows):
    want = Counter()
    for r in rows(monitor.unsent_notices):
        variables = {"name": r.name, "day": r.clean_desired, "delivery_company": "우체국"} if r.kind == "M" else {"name": r.name}
        want[r.sheet_id, r.kind, r.row_num, r.value, r.phone, "021", "ATA", "P", f"T{r.kind}", tuple(sorted(variables.items()))] += 1
    got = monitor.customer_notices(spark, data, sender="021", template_m="TM", template_l="TL", profile_id="P", date_var="day")
    assert_same_rows(rows_of(got), want, "customer_notices")


@pytest.mark.parametrize("placement", ["append", "first_gap"])
def test_assign_ledger_rows(spark, data, rows, tmp_path, placement):
    starts = rows(intake.first_empty_row)
    sheet = max(r.sheet_id for r in starts)
    last = max((r for r in starts if r.sheet_id == sheet), key=lambda r: r.snapshot_id)
    first = last.append_at if placement == "append" else last.first_empty
    boxes = sorted(rows(intake.expand_boxes), key=lambda r: (r.arrival_seq, r.line_no, r.box_no))
    want = Counter((sheet, first + at, r.event_key, r.line_no, r.box_no, tuple(r.cells)) for at, r in enumerate(boxes))
    out = str(tmp_path / "out")
    assert_same_rows(rows_of(intake.assign_ledger_rows(spark, data, sheet, placement, out)), want, placement)
    snapshot = {r.row_num: r.cells for r in spark.read.parquet(f"{out}/ledger_snapshot").collect()}
    assert all(tuple(snapshot[row][:9]) == cells for _, row, *_, cells in want)


def test_responses_without_orders_are_counted(spark, data, tmp_path):
    listed = {r.response_id for r in orders.unwrap_order_responses(spark, data, str(tmp_path)).collect()}
    ok = spark.read.parquet(f"{data}/shop_responses.parquet").where("endpoint = 'orders' and http_status = 200").collect()
    counted = {r.run_id: r.responses for r in spark.read.parquet(f"{tmp_path}/empty_responses").collect()}
    assert counted == Counter(r.run_id for r in ok if r.response_id not in listed)
