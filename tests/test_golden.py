"""Hand-traced cases on small frames built in the tests, including odd rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderflow.functions import variant as V
from orderflow.functions.dates import clean_date
from orderflow.functions.text import strip_link_markup
from orderflow.operators import calendar, conform, flat, intake, reports, sku
from orderflow.sources.exports import workbook_rows
from orderflow.sources.shop import orders_variant

CHAT_SCHEMA = (
    "arrival_seq BIGINT, received_at TIMESTAMP, event_id STRING, event_time BIGINT, event_type STRING, "
    "subtype STRING, user STRING, channel STRING, ts STRING, text STRING, attachments ARRAY<STRUCT<text: STRING>>"
)
NOW = dt.datetime(2024, 8, 20, 3, 0, 0)


def events(spark, rows):
    full = [(i, NOW, eid, et, "message", None, "U1", "C1", ts, text, att) for i, (eid, et, ts, text, att) in enumerate(rows)]
    return spark.createDataFrame(full, CHAT_SCHEMA)


def test_markup_examples(spark):
    df = spark.createDataFrame(
        [("call <tel:0212345678|02) 1234-5678> now",), ("<https://shop.test/a?b=1|our shop> and <mailto:a@b.test|mail>",), ("see <https://shop.test/>",)], "s STRING"
    )
    got = [r[0] for r in df.select(strip_link_markup("s")).collect()]
    assert got == ["call 02) 1234-5678 now", "our shop and mail", "see https://shop.test/"]


def test_sample_message_gives_two_ledger_rows(spark):
    # Request line made up for the test, in the form senders post.
    text = "박하늘|010-7788-9900|(48321) 부산시 수영구 9길|2026-04-02|2개"
    ev = events(spark, [("E1", 1723567890, "1723567890.1234", text, None)])
    reqs = intake.parse_pickup_requests(intake.request_lines(intake.message_texts(intake.dedup_events(ev))))
    r = reqs.first()
    assert (r.name, r.phone, r.postal_code, r.address, r.box_count, r.desired_date) == (
        "박하늘", "010-7788-9900", "48321", "부산시 수영구 9길", 2, "2026-04-02"
    )
    assert r.received_date == "8/14"
    boxes = intake.expand_boxes(reqs).collect()
    assert [b.box_no for b in boxes] == [1, 2]
    assert all(b.cells[5] == "2" and b.cells[0] == "" and b.cells[6] == "" for b in boxes)


def test_line_rules(spark):
    text = "\n".join([
        "이름|연락처|주소|희망일자|박스수",
        "A|1|addr|d",
        "A|<tel:0100|010-0>|addr|d|1|extra",
        "A|1|(abc) x (y)|d|1",
        "A|1|(123 x|d|1",
    ])
    ev = events(spark, [("E1", 1, "1", text, None)])
    reqs = intake.parse_pickup_requests(intake.request_lines(intake.message_texts(intake.dedup_events(ev))))
    got = [(r.line_no, r.phone, r.postal_code, r.address) for r in reqs.orderBy("line_no").collect()]
    assert got == [(3, "010-0", "", "addr"), (4, "1", "abc", "x (y)"), (5, "1", "", "(123 x")]


@pytest.mark.parametrize(
    "field,count,rows",
    [("2개", 2, 2), ("5개+", 5, 5), ("2 개", 2, 2), ("", 1, 1), ("5개 이상", 1, 1), ("2.5", 1, 1),
     ("0개", 0, 0), ("-1", -1, 0), ("２", 1, 1), ("　3　", 3, 3)],
)
def test_box_counts(spark, field, count, rows):
    ev = events(spark, [("E1", 1, "1", f"A|1|addr|d|{field}", None)])
    reqs = intake.parse_pickup_requests(intake.request_lines(intake.message_texts(intake.dedup_events(ev))))
    assert reqs.first().box_count == count
    assert intake.expand_boxes(reqs).count() == rows


def test_dedup_and_attachment_rules(spark):
    rows = [
        ("E1", 1, "1", "first", None),
        ("E1", 1, "1", "second", None),  # same id: only the first
        (None, 1, "1", "", [{"text": None}, {"text": "a"}, {"text": "b"}]),
        ("", 1, "2", "", [{"text": None}, {"text": "a"}, {"text": "b"}]),  # same content, blank id
        ("E3", 1, "3", "", [{"text": ""}, {"text": "b"}]),  # first text attachment is empty: no row
    ]
    ev = events(spark, rows)
    deduped = intake.dedup_events(ev)
    assert deduped.count() == 3
    texts = sorted(r.clean_text for r in intake.message_texts(deduped).collect())
    assert texts == ["a", "first"]


def test_received_dates(spark):
    rows = [
        ("E1", 1722783600, "1723567890.1234", "x", None),
        ("E2", 1722783600, None, "x", None),
        ("E3", 1722783600, "bad", "x", None),
    ]
    got = {r.event_key: r.received_date for r in intake.received_dates(intake.message_texts(intake.dedup_events(events(spark, rows)))).collect()}
    assert got == {"E1": "8/14", "E2": "8/5", "E3": "8/20"}


def test_first_empty_row(spark):
    ledger = spark.createDataFrame(
        [("s", 0, 1, ["h", "h"]), ("s", 0, 2, ["", "a"]), ("s", 0, 3, ["", "b"]),
         ("t", 0, 1, ["h", "h"]), ("t", 0, 2, ["", "a"]), ("t", 0, 3, ["", " "]), ("t", 0, 4, ["", "b"])],
        "sheet_id STRING, snapshot_id BIGINT, row_num BIGINT, cells ARRAY<STRING>",
    )
    got = {r.sheet_id: (r.first_empty, r.last_used, r.append_at) for r in intake.first_empty_row(ledger).collect()}
    assert got == {"s": (4, 3, 4), "t": (3, 4, 5)}


@pytest.mark.parametrize(
    "raw,clean",
    [("2024-01-05", "2024-01-05"), ("'2024-01-05", "2024-01-05"), ("2024-1-5", "2024-01-05"),
     ("2024/01/05", "2024-01-05"), ("2024. 1. 5", "2024-01-05"), ("2024년1월5일", "2024-01-05"),
     ("2024. 1. 5.", "2024. 1. 5."), ("2024년 1월 5일", "2024년 1월 5일"), ("2024-02-30", "2024-02-30"),
     ("8/5", "8/5"), ("", ""), (None, "")],
)
def test_clean_date(spark, raw, clean):
    df = spark.createDataFrame([(raw,)], "d STRING")
    assert df.select(clean_date("d")).first()[0] == clean


def test_sku_policies(spark):
    rows = [(1, "SKU", "그룹"), (2, "A", "1"), (3, "A", "2"), (4, "B", "3"), (5, "B", ""), (6, " C ", "2"), (7, "", "9")]
    m = spark.createDataFrame([("x", r, k, t, "u") for r, k, t in rows],
                              "source STRING, row_num BIGINT, source_sku STRING, target_sku STRING, updated_by STRING")

    def dim(policy):
        return {r.source_sku: r.target_sku for r in sku.build_sku_dimension(m, "x", policy).collect()}

    assert dim("strict") == {"A": "2", "B": "3", "C": "2"}
    assert dim("identity") == {"SKU": "그룹", "A": "2", "B": "B", " C ": "2"}
    assert dim("trimmed") == {"SKU": "그룹", "A": "2", "B": "", "C": "2"}
    audit = sku.audit_sku_mapping(m).first()
    assert (audit.total, audit.shared_targets) == (3, 1)


def test_goods_ids(spark):
    dim = spark.createDataFrame([("A", "800001"), ("B", "G-0011"), ("C", "-5")], "source_sku STRING, target_sku STRING")
    codes = spark.createDataFrame([("A",), ("B",), ("C",), ("Z",), ("",)], "code STRING")
    got = {r.code: (r.goods_id, r.is_default_goods) for r in sku.goods_id_lookup(codes, dim).collect()}
    assert got == {"A": (800001, False), "B": (799109, True), "C": (-5, False), "Z": (799109, True), "": (799109, True)}


def test_reshaping_examples(spark):
    cells = spark.createDataFrame(
        [("f", "S", 1, ["a", "b", "c"]), ("f", "S", 2, ["1", "2"])],
        "file_name STRING, sheet_name STRING, row_num BIGINT, cells ARRAY<STRING>",
    )
    rows = workbook_rows(cells)
    r = rows.first()
    assert r.record == {"a": "1", "b": "2", "c": ""}
    p = conform.project_pairs(rows, [("a", "x"), ("z", "y")]).first()
    assert (p.x, p.y) == ("1", None)
    fields = conform.rename_and_carry(rows, [("a", "b"), ("z", "y")]).first().fields
    assert [(f.name, f.value) for f in fields] == [("b", "1"), ("a", "1"), ("c", "")]
    assert conform.conform_to_template(rows, ["b", "q", "a"]).first()["values"] == ["2", None, "1"]
    assert conform.sheet_rows(rows, ["x", "c", "q"], {"x": "a"}).first().cells == ["1", "", ""]


@pytest.mark.parametrize("amount,qty,price", [(10000, 3, 3333), (5, 2, 3), (-5, 2, -2), (7, 0, 7), (7, -1, 7)])
def test_flat_item_price(spark, amount, qty, price):
    body = '{"data": [{"orderNo": "O1", "lastPayAmt": %s, "orderCnt": %s, "optionCode": " K1 "}]}' % (amount, qty)
    resp = spark.createDataFrame(
        [(1, "r", "flat_orders", "{}", NOW, 200, body, None)],
        "response_id BIGINT, run_id STRING, endpoint STRING, request_params STRING, fetched_at TIMESTAMP, "
        "http_status INT, body STRING, request_key STRING",
    )
    dim = spark.createDataFrame([("K1", "W1")], "source_sku STRING, target_sku STRING")
    row = flat.flat_shipments(flat.flat_orders(resp), dim).first()
    assert row.item_price == price
    assert row.sku == "W1"
    assert row.qty == (qty if qty != 0 else 1)


def test_envelopes(spark):
    bodies = ['{"orders": [{"orderNo": "a"}]}', '{"data": [{"orderNo": "b"}]}', '[{"orderNo": "c"}]',
              '{"orderNo": "d"}', '{"orders": []}', '"scalar"', "<html>502</html>", '[1, {"orderNo": "e"}]']
    resp = spark.createDataFrame(
        [(i, "r", "orders", "{}", NOW, 200, b, None) for i, b in enumerate(bodies)],
        "response_id BIGINT, run_id STRING, endpoint STRING, request_params STRING, fetched_at TIMESTAMP, "
        "http_status INT, body STRING, request_key STRING",
    )
    got = sorted((r.response_id, r.order_pos) for r in orders_variant(resp).collect())
    assert got == [(0, 1), (1, 1), (2, 1), (3, 1), (7, 2)]


def test_business_slots(spark):
    # Seoul times; 2024-01-01 is a holiday and 2024-01-06 a Saturday.
    seoul = [dt.datetime(2024, 1, 2, 13, 29), dt.datetime(2024, 1, 2, 13, 30), dt.datetime(2024, 1, 2, 14, 0),
             dt.datetime(2024, 1, 1, 13, 0), dt.datetime(2024, 1, 6, 13, 0)]
    rows = [(i, s - dt.timedelta(hours=9)) for i, s in enumerate(seoul)]
    df = spark.createDataFrame(rows, "response_id BIGINT, fetched_at TIMESTAMP")
    hol = spark.createDataFrame([(dt.date(2024, 1, 1), "new year")], "holiday DATE, name STRING")
    got = {r.response_id: r.slot for r in calendar.business_slots(df, hol).collect()}
    assert got == {0: "fetch", 1: "send", 2: None, 3: None, 4: None}


def test_consecutive_numbers_match_row_number_across_blocks(spark):
    from pyspark.sql import Window

    from orderflow.operators.common import consecutive_numbers

    df = spark.range(0, 500).select(
        (F.col("id") % 3).cast("string").alias("part"), (F.col("id") * 7 % 1000).alias("seq")
    )
    got = consecutive_numbers(df, ["seq"], F.floor(F.col("seq") / 50), 10, "n", partition_by=["part"])
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("part").orderBy("seq")) + 9)
    assert sorted(map(tuple, got.select("part", "seq", "n").collect())) == sorted(
        map(tuple, want.select("part", "seq", "n").collect())
    )


def test_notice_retry_queue(spark):
    t = dt.datetime
    schema = ("receipt_id BIGINT, target STRING, message_key STRING, run_id STRING, attempted_at TIMESTAMP, "
              "outcome STRING, response STRING, error STRING")
    rows = [
        # resent after an error and then delivered: not pending
        (1, "chat", "m:5:A1", "r1", t(2024, 3, 4, 9, 0), "error", None, "timeout"),
        (2, "chat", "m:5:A1", "r2", t(2024, 3, 4, 9, 10), "ok", "{}", None),
        # two failures; the later one is reported
        (3, "gateway", "010|2024-03-05", "r1", t(2024, 3, 4, 8, 0), "error", None, "first"),
        (4, "gateway", "010|2024-03-05", "r2", t(2024, 3, 4, 8, 30), "falsy", None, "second"),
        # same time twice: the higher receipt id is the later attempt; a missing time sorts first
        (5, "chat", "l:7:X", "r1", t(2024, 3, 4, 10, 0), "error", None, "low id"),
        (6, "chat", "l:7:X", "r1", t(2024, 3, 4, 10, 0), "error", None, "high id"),
        (7, "chat", "l:7:X", "r1", None, "error", None, "no time"),
        # no outcome recorded counts as not delivered
        (8, "chat", "m:9:Q", "r3", t(2024, 3, 4, 10, 30), None, None, None),
        # the warehouse and keyless rows are not notices
        (9, "warehouse", "ORD-1", "r1", t(2024, 3, 4, 7, 0), "error", None, "x"),
        (10, "chat", None, "r1", t(2024, 3, 4, 7, 0), "error", None, "x"),
    ]
    receipts = spark.createDataFrame(rows, schema)
    got = reports.notice_retry_queue(receipts, F.lit(t(2024, 3, 4, 11, 0)).cast("timestamp"))
    out = {r["message_key"]: (r["target"], r["attempts"], r["last_outcome"], r["last_error"], r["age_minutes"])
           for r in got.collect()}
    assert out == {
        "010|2024-03-05": ("gateway", 2, "falsy", "second", 180),
        "l:7:X": ("chat", 3, "error", "high id", 60),
        "m:9:Q": ("chat", 1, None, None, 30),
    }


def test_field_map_tells_odd_values_apart(spark):
    # Values made up for the test: (JSON, text, truthy, truthy in JavaScript, is a string, is a number, as a number).
    cases = [
        ('""', "", False, False, True, False, None), ('"0"', "0", True, True, True, False, 0.0), ('"[]"', "[]", True, True, True, False, None),
        ("0", "0", False, False, False, True, 0.0), ("-0.0", "0", False, False, False, True, 0.0), ("0e5", "0.0", False, False, False, True, 0.0),
        ("-1.50", "-1.5", True, True, False, True, -1.5), ("1e999", "Infinity", True, True, True, False, None),
        ("true", "true", True, True, False, False, None), ("false", "false", False, False, False, False, None), ("null", None, False, False, False, False, None),
        ("[]", "[]", False, True, False, False, None), ("{}", "{}", False, True, False, False, None),
        ("[null]", "[null]", True, True, False, False, None), ("[1]", "[1]", True, True, False, False, None), ('{"a":null}', '{"a":null}', True, True, False, False, None),
    ]
    rows = spark.createDataFrame([(f'{{"x":{json}}}',) for json, *_ in cases] + [("[1]",), ("{}",), (None,)], "body string")
    x = V.entry(F.col("f"), "x")
    told = rows.select("body", V.fields(F.try_parse_json("body")).alias("f")).select(
        "body", V.text(x), V.truthy(x), V.truthy(x, js=True), V.is_string(x), V.is_number(x), V.to_double(x)
    )
    got = {r[0]: tuple(r)[1:] for r in told.collect()}
    assert got == {f'{{"x":{json}}}': tuple(want) for json, *want in cases} | dict.fromkeys(["[1]", "{}", None], (None, False, False, False, False, None))
    # Telling values apart takes no second copy of each as JSON text.
    assert "to_json" not in told._jdf.queryExecution().analyzed().toString()
