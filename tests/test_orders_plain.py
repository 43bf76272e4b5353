"""Order jobs against a plain-Python reading of the same rules, over whole landed tables."""

from __future__ import annotations

import datetime as dt

import pytest

from orderflow.plans import orders as P
from tests import plain_orders as R
from tests.conftest import assert_same_rows, duck, rows_of
from collections import Counter

AS_OF = "2026-09-01 12:00:00"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def small_dir(request):
    import os

    from tests.conftest import data_root

    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def responses(small_dir):
    con = duck(small_dir)
    cols = [d[0] for d in con.execute("select * from shop_responses limit 0").description]
    return [dict(zip(cols, r)) for r in con.execute("select * from shop_responses").fetchall()]


@pytest.fixture(scope="module")
def sheet_dim(small_dir):
    """The strict dimension of the first mapping source that has rows."""
    con = duck(small_dir)
    rows = con.execute("select distinct source, row_num, source_sku, target_sku from sku_mappings").fetchall()
    for source in ("sheet", "csv"):
        dim = {}
        for src, row_num, key, target in sorted(rows, key=lambda r: (r[0], r[1])):
            if src != source or row_num <= 1:
                continue
            k, t = R.strip(key or ""), R.strip(target or "")
            if k and t:
                dim[k] = t
        if dim:
            return dim
    return {}


def test_unwrap_matches_plain(spark, small_dir, responses):
    expected = Counter(
        (r["response_id"], pos, R.text(R.first(o, ("orderNo", "order_no", "orderNumber", "id"))),
         R.text(o.get("orderStatusType")))
        for r, pos, o in R.orders(responses)
    )
    actual = rows_of(P.unwrap_order_responses(spark, small_dir), ["response_id", "order_pos", "order_no", "status"])
    assert_same_rows(actual, expected, "unwrap")


def test_quarantine_and_normalize_partition_all_orders(spark, small_dir, responses):
    expected_rejects = Counter()
    expected_orders = Counter()
    as_of = dt.datetime.fromisoformat(AS_OF)
    for r, pos, o in R.orders(responses):
        items, rejected = R.canonical(o)
        if rejected:
            expected_rejects[(r["response_id"], pos)] += 1
            continue
        total = sum(it["total_price"] for _, it in items)
        expected_orders[(
            r["response_id"], pos,
            R.first_text(o, ("orderNo", "order_no", "orderNumber", "id")),
            R.order_date(o, as_of),
            R.first_text(o, ("customerName", "customer_name", "buyerName", "buyer_name")),
            R.first_text(o, ("customerPhone", "customer_phone", "buyerPhone", "buyer_phone")),
            R.first_text(o, ("recipientName", "recipient_name", "receiverName", "receiver_name", "customerName")),
            R.first_text(o, ("deliveryZipCode", "delivery_zip_code", "zipCode", "zip_code", "postCode")),
            R.first_text(o, ("deliveryAddress1", "delivery_address1", "address1", "baseAddress")),
            R.first_text(o, ("memo", "orderMemo", "customerMemo", "remarks")),
            R.urgency(o),
            R.first_text(o, ("shippingMethod", "shipping_method", "deliveryMethod", "deliveryType"), "STANDARD"),
            len(items),
            round(total, 6),
        )] += 1
    rejects = rows_of(P.quarantine_orders(spark, small_dir), ["response_id", "order_pos"])
    assert_same_rows(rejects, expected_rejects, "quarantine")
    cols = [
        "response_id", "order_pos", "order_no", "order_date", "customer_name", "customer_phone", "recipient_name",
        "zip_code", "address1", "memo", "urgency", "shipping_method", "item_count", "total_amount",
    ]
    assert_same_rows(rows_of(P.normalize_orders(spark, small_dir, as_of=AS_OF), cols), expected_orders, "normalize_orders")


def test_normalize_items_matches_plain(spark, small_dir, responses, sheet_dim):
    expected = Counter()
    for r, pos, o in R.orders(responses):
        items, rejected = R.canonical(o)
        if rejected:
            continue
        for ipos, it in items:
            code = it["original_code"]
            expected[(
                r["response_id"], pos, ipos, code, sheet_dim.get(code, code), it["product_name"], it["option_name"],
                it["quantity"], round(it["unit_price"], 6), round(it["total_price"], 6), round(it["weight"], 6),
                it["size"],
            )] += 1
    cols = [
        "response_id", "order_pos", "item_pos", "original_code", "product_code", "product_name", "option_name",
        "quantity", "unit_price", "total_price", "weight", "size",
    ]
    assert_same_rows(rows_of(P.normalize_items(spark, small_dir), cols), expected, "normalize_items")


def test_outbound_lines_match_plain(spark, small_dir, responses, sheet_dim):
    as_of = dt.datetime.fromisoformat(AS_OF)
    expected = Counter()
    for r, pos, o in R.orders(responses):
        lst = R.first(o, ("items", "orderItems"))
        if lst is R.MISSING:
            continue
        if not isinstance(lst, list) or any(not isinstance(x, dict) for x in lst):
            continue
        lines, failed = [], False
        for ipos, x in enumerate(lst, 1):
            p = R.first(x, ("totalPrice", "unitPrice"))
            price = 0 if p is R.MISSING else R.to_int(p)
            if price is None:
                failed = True
                break
            code = R.first_text(x, ("productCode", "sku"))
            target = sheet_dim.get(code)
            goods = int(target) if target is not None and R._INT.match(target) else 799109
            parsed = R.parse_order_time(R.first(o, ("orderDate", "order_date", "createdAt", "created_at")))
            a1 = R.first_text(o, ("deliveryAddress1", "address1"))
            a2 = R.first_text(o, ("deliveryAddress2", "address2"))
            lines.append((
                r["response_id"], pos, ipos, R.first_text(o, ("orderNo",)),
                "샵바이 주문 - " + R.first_text(x, ("productName",)),
                (parsed or as_of).strftime("%Y-%m-%d %H:%M:%S"),
                R.first_text(o, ("recipientName", "customerName")),
                R.first_text(o, ("recipientPhone", "customerPhone")),
                R.strip(f"{a1} {a2}") if a1 and a2 else a1 + a2,
                R.first_text(o, ("deliveryZipCode", "zipCode")),
                R.first_text(o, ("deliveryMemo", "memo")),
                price, goods, target is None or not R._INT.match(target),
            ))
        if not failed:
            expected.update(lines)
    cols = [
        "response_id", "order_pos", "item_pos", "company_order_id", "company_memo", "order_at", "receiver_name",
        "receiver_phone", "receiver_address", "receiver_zipcode", "receiver_memo", "price", "goods_id",
        "is_default_goods",
    ]
    assert_same_rows(rows_of(P.outbound_lines(spark, small_dir, as_of=AS_OF), cols), expected, "outbound_lines")


def workflow_dim(data_dir):
    """The trimmed 'workflow' dimension: last row wins, empty targets kept."""
    con = duck(data_dir)
    rows = con.execute(
        "select distinct row_num, source_sku, target_sku from sku_mappings where source = 'workflow' order by row_num"
    ).fetchall()
    dim = {}
    for _, key, target in rows:
        k = R.strip(key or "")
        if k:
            dim[k] = R.strip(target or "")
    return dim


def test_flat_shipments_match_plain(spark, small_dir, responses):
    dim = workflow_dim(small_dir)
    expected = Counter()
    for r, pos, o in R.orders(responses, "flat_orders", ("data", "orders"), self_as_order=False):
        js = dict(containers=False)
        sku = R.strip(R.first_text(o, ("optionCode", "productManagementCd", "optionManagementCd"), "", **js))
        if dim.get(sku):
            sku = dim[sku]
        qty_v = R.to_float(R.first(o, ("orderCnt", "quantity"), False))
        qty = qty_v if qty_v is not None else 1.0
        amount_v = R.to_float(R.first(o, ("lastPayAmt", "totalPrice"), False))
        amount = amount_v if amount_v is not None else 0.0
        parts = [R.text(o.get(k)) for k in ("receiverAddress", "receiverDetailAddress") if R.truthy(o.get(k, R.MISSING), False)]
        import math

        expected[(
            r["response_id"], pos,
            R.first_text(o, ("orderNo",), None, **js),
            R.first_text(o, ("receiverName", "ordererName"), None, **js),
            R.first_text(o, ("receiverContact1", "receiverPhone", "ordererContact1"), None, **js),
            R.first_text(o, ("receiverZipCode", "zipCode"), None, **js),
            " ".join(parts), sku, int(qty), round(amount, 6),
            R.first_text(o, ("paidYmdt", "paidAt", "registerYmdt"), "", **js)[:10],
            int(math.floor(amount / qty + 0.5)) if qty > 0 else int(amount),
            R.first_text(o, ("deliveryMemo", "orderMemo"), "", **js),
        )] += 1
    cols = ["response_id", "order_pos", "order_no", "name", "phone", "zip", "address", "sku", "qty", "order_amount",
            "order_date", "item_price", "memo"]
    from orderflow.plans import flat

    assert_same_rows(rows_of(flat.flat_shipments(spark, small_dir), cols), expected, "flat_shipments")


def test_product_log_matches_plain(spark, small_dir, responses):
    expected = Counter()
    for r, pos, o in R.orders(responses):
        for ipos, x in enumerate(R.as_list(R.first(o, ("items", "orderItems", "orderProducts"))), 1):
            if isinstance(x, dict):
                expected[(r["response_id"], pos, ipos, R.first_text(x, ("productName", "name")),
                          R.first_text(x, ("productNo", "mallProductNo")))] += 1
    cols = ["response_id", "order_pos", "item_pos", "product_name", "product_no"]
    assert_same_rows(rows_of(P.product_log(spark, small_dir, logged_at="2026-09-01 00:00:00"), cols), expected, "product_log")


def test_order_timestamp_matches_plain(spark, small_dir, responses):
    as_of = dt.datetime.fromisoformat(AS_OF)
    expected = Counter()
    for r, pos, o in R.orders(responses):
        raw = R.first(o, ("orderDate", "order_date", "createdAt", "created_at"))
        parsed = R.parse_order_time(raw)
        expected[(r["response_id"], pos, R.text(raw), parsed, R.order_date(o, as_of))] += 1
    cols = ["response_id", "order_pos", "raw_date", "parsed", "formatted"]
    assert_same_rows(rows_of(P.order_timestamp(spark, small_dir, as_of=AS_OF), cols), expected, "order_timestamp")


def test_outcomes_and_run_summary_match_plain(spark, small_dir, responses):
    con = duck(small_dir)
    receipts = con.execute(
        "select run_id, message_key, outcome from send_receipts where target = 'warehouse' "
        "qualify row_number() over (partition by run_id, message_key order by attempted_at desc, receipt_id desc) = 1"
    ).fetchall()
    latest = {(r, k): o for r, k, o in receipts}
    names = {"ok": "success", "falsy": "failed", "error": "error"}
    expected, summary = Counter(), {}
    for run in {r["run_id"] for r in responses if r["endpoint"] == "orders"}:
        summary[run] = [0, 0, 0, 0]
    for r, pos, o in R.orders(responses):
        lst = R.first(o, ("items", "orderItems"))
        lines = isinstance(lst, list) and bool(lst) and all(isinstance(x, dict) for x in lst) and all(
            R.first(x, ("totalPrice", "unitPrice")) is R.MISSING
            or R.to_int(R.first(x, ("totalPrice", "unitPrice"))) is not None
            for x in lst
        )
        label = R.text(R.first(o, ("orderNo",))) or f"ORDER_{pos}"
        if not lines:
            outcome = "no_items"
        else:
            got = latest.get((r["run_id"], label))
            outcome = "not_sent" if got is None else names.get(got, "error")
        expected[(r["response_id"], pos, r["run_id"], label, outcome)] += 1
        s = summary[r["run_id"]]
        s[0] += 1
        s[1] += 0 if R.canonical(o)[1] else 1
        s[2] += outcome == "success"
        s[3] += outcome != "success"
    cols = ["response_id", "order_pos", "run_id", "order_label", "outcome"]
    assert_same_rows(rows_of(P.order_outcomes(spark, small_dir), cols), expected, "order_outcomes")
    want = Counter((run, *v, "completed") for run, v in summary.items())
    assert_same_rows(rows_of(P.run_summary(spark, small_dir)), want, "run_summary")
