"""Streaming jobs equal their batch forms whatever the micro-batch split, across a restart."""

from __future__ import annotations

import os
import shutil
import tempfile
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from orderflow.plans import flat, intake, monitor, orders
from orderflow.streaming import events, ledger
from orderflow.streaming import tracking
from tests.conftest import LANDED_TABLES, assert_same_rows, data_root, rows_of


def land(data_dir: str, name: str, order_col: str, parts: int) -> tuple[str, list]:
    """A fresh folder holding every table except ``name``, plus ``name`` cut into ordered parts (not yet landed)."""
    folder = tempfile.mkdtemp(prefix="orderflow-landing-")
    for other in LANDED_TABLES:
        if other != name:
            shutil.copy(os.path.join(data_dir, f"{other}.parquet"), folder)
    table = pq.read_table(os.path.join(data_dir, f"{name}.parquet"))
    table = table.take(pc.sort_indices(table, [(order_col, "ascending")]))
    step = max(1, -(-table.num_rows // parts))
    pieces = [table.slice(i, step) for i in range(0, table.num_rows, step)]
    return folder, pieces


def drop(folder: str, name: str, pieces: list, start: int, stop: int) -> None:
    for i in range(start, stop):
        pq.write_table(pieces[i], os.path.join(folder, f"{name}-{i:04d}.parquet"))
        time.sleep(0.01)


def run_in_two_goes(job, spark, folder, name, pieces, out_dir):
    """Land half the parts, run, land the rest, run again from the same checkpoint."""
    half = len(pieces) // 2
    drop(folder, name, pieces, 0, half)
    job(spark, folder, out_dir=out_dir, max_files=1)
    drop(folder, name, pieces, half, len(pieces))
    return job(spark, folder, out_dir=out_dir, max_files=2)


@pytest.fixture(scope="module")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


def test_stream_dedup_events_equals_batch(spark, small_dir):
    folder, pieces = land(small_dir, "chat_events", "arrival_seq", 5)
    out = tempfile.mkdtemp(prefix="orderflow-out-")
    streamed = run_in_two_goes(events.stream_dedup_events, spark, folder, "chat_events", pieces, out)
    stored = spark.read.parquet(os.path.join(small_dir, "processed_keys.parquet")).where("kind = 'event'")
    batch = intake.dedup_events(spark, small_dir).join(
        stored.selectExpr("key AS event_key"), "event_key", "left_anti"
    )
    cols = ["event_key", "arrival_seq", "received_at"]
    assert_same_rows(rows_of(streamed, cols), rows_of(batch, cols), "stream_dedup_events")


def test_stream_intake_equals_batch(spark, small_dir):
    folder, pieces = land(small_dir, "chat_events", "arrival_seq", 4)
    out = tempfile.mkdtemp(prefix="orderflow-out-")
    streamed = run_in_two_goes(events.stream_intake_ledger, spark, folder, "chat_events", pieces, out)
    batch = intake.intake_ledger_rows(spark, small_dir, out_dir=tempfile.mkdtemp(prefix="orderflow-out-"))
    assert_same_rows(rows_of(streamed), rows_of(batch), "stream_intake_ledger")
    numbers = [r["row_num"] for r in spark.read.parquet(f"{out}/ledger_rows").select("row_num").collect()]
    assert len(numbers) == len(set(numbers)), "ledger rows must not share a row number"
    if numbers:
        assert max(numbers) - min(numbers) + 1 == len(numbers), "ledger rows are consecutive"


def test_stream_cell_changes_equals_batch(spark, small_dir):
    folder, pieces = land(small_dir, "ledger_snapshots", "snapshot_id", 6)
    out = tempfile.mkdtemp(prefix="orderflow-out-")
    streamed = run_in_two_goes(ledger.stream_cell_changes, spark, folder, "ledger_snapshots", pieces, out)
    assert_same_rows(rows_of(streamed), rows_of(monitor.changed_cells(spark, small_dir)), "stream_cell_changes")


def test_a_batch_reads_the_values_of_its_own_sheets(spark, tmp_path):
    rows = spark.createDataFrame([(f"s{at}", at) for at in range(50)], ledger.BASELINE_SCHEMA).withColumn("sheet_part", ledger.sheet_part())
    ledger.write_batch(rows, str(tmp_path), 0, ["sheet_part"])
    part = rows.where("sheet_id = 's7'").first().sheet_part
    stored = ledger.stored_values(spark, str(tmp_path), ledger.BASELINE_SCHEMA, 1, [part])
    assert "s7" in {r.sheet_id for r in stored.collect()} and stored.count() < 10
    scan = next(x for x in stored._jdf.queryExecution().toString().splitlines() if "PartitionFilters: [" in x)
    assert "sheet_part" in scan.split("PartitionFilters: [")[1].split("]")[0]


def test_stream_tracking_merge_equals_batch(spark, small_dir):
    folder, pieces = land(small_dir, "tracking_feed", "received_at", 5)
    out = tempfile.mkdtemp(prefix="orderflow-out-")
    streamed = run_in_two_goes(tracking.stream_tracking_merge, spark, folder, "tracking_feed", pieces, out)
    assert_same_rows(rows_of(streamed), rows_of(flat.tracking_latest(spark, small_dir)), "stream_tracking_merge")
    # Each batch wrote only the orders that it changed.
    changed = spark.read.parquet(f"{out}/state").groupBy("batch_id").count().collect()
    assert len(changed) == 4 and all(r["count"] < streamed.count() for r in changed)


def test_stream_monitor_marks_only_successful_sends(spark, small_dir):
    folder, pieces = land(small_dir, "ledger_snapshots", "snapshot_id", 6)
    out = tempfile.mkdtemp(prefix="orderflow-out-")
    marks = tempfile.mkdtemp(prefix="orderflow-marks-")

    def flaky(target, key, payload):
        # Made-up transport for the test: the first attempt of every chat key with an even hash fails.
        import hashlib
        import os as _os

        mark = _os.path.join(marks, hashlib.md5(f"{target}|{key}".encode()).hexdigest())
        if target == "chat" and int(mark[-1], 16) % 2 == 0 and not _os.path.exists(mark):
            open(mark, "w").close()
            raise RuntimeError("chat unavailable")
        return {"ok": True}

    half = len(pieces) // 2
    drop(folder, "ledger_snapshots", pieces, 0, half)
    ledger.stream_monitor_notices(spark, folder, sender=flaky, out_dir=out, max_files=1)
    drop(folder, "ledger_snapshots", pieces, half, len(pieces))
    receipts = ledger.stream_monitor_notices(spark, folder, sender=flaky, out_dir=out, max_files=1)
    # A final empty landing retries what is still pending.
    pq.write_table(pieces[-1].slice(0, 0), os.path.join(folder, "ledger_snapshots-9999.parquet"))
    receipts = ledger.stream_monitor_notices(spark, folder, sender=flaky, out_dir=out, max_files=1)

    ok = receipts.where("outcome = 'ok'")
    chat_ok = ok.where("target = 'chat'").groupBy("message_key").count()
    assert chat_ok.where("count > 1").count() == 0, "a staff notice succeeded twice"
    changes = monitor.enrich_changes(spark, small_dir).selectExpr(
        "concat_ws(':', kind, sheet_id, cast(row_num as string), value) AS message_key"
    )
    assert changes.join(chat_ok, "message_key", "left_anti").count() == 0, "every change got its staff notice"
    gateway_ok = ok.where("target = 'gateway'").groupBy("message_key").count()
    assert gateway_ok.where("count > 1").count() == 0, "a customer notice was sent twice"
    unsent = monitor.unsent_notices(spark, small_dir).selectExpr(
        "concat_ws('|', sheet_id, kind, phone, clean_desired) AS message_key"
    )
    assert_same_rows(rows_of(gateway_ok, ["message_key"]), rows_of(unsent, ["message_key"]), "customer notices")


def test_stream_intake_continues_after_a_blank_name_row(spark, small_dir):
    import datetime as dt

    import pyarrow as pa

    folder, _ = land(small_dir, "chat_events", "arrival_seq", 1)
    event = pa.struct([("type", pa.string()), ("subtype", pa.string()), ("user", pa.string()), ("channel", pa.string()),
                       ("ts", pa.string()), ("text", pa.string()), ("attachments", pa.list_(pa.struct([("text", pa.string())])))])
    schema = pa.schema([("arrival_seq", pa.int64()), ("received_at", pa.timestamp("us", tz="UTC")), ("team_id", pa.string()),
                        ("type", pa.string()), ("event_id", pa.string()), ("event_time", pa.int64()), ("event", event)])

    def envelope(seq, event_id, text):
        # Made-up requests for the test; the first has a blank name field, so its box rows leave column B empty.
        return {"arrival_seq": seq, "received_at": dt.datetime(2024, 3, 4, 1, 0, seq, tzinfo=dt.timezone.utc),
                "team_id": "T1", "type": "event_callback", "event_id": event_id, "event_time": 1709514000 + seq,
                "event": {"type": "message", "subtype": None, "user": "U1", "channel": "C1", "ts": f"{1709514000 + seq}.000100",
                          "text": text, "attachments": None}}

    pieces = [
        pa.Table.from_pylist([envelope(1, "EvTestBlankName", " | 010-0000-0001 | (04524) Test road 1 | 2024-03-05 | 2")], schema),
        pa.Table.from_pylist([envelope(2, "EvTestNamed", "Test Person | 010-0000-0002 | (04524) Test road 2 | 2024-03-06 | 1")], schema),
    ]
    out = tempfile.mkdtemp(prefix="orderflow-out-")
    run_in_two_goes(events.stream_intake_ledger, spark, folder, "chat_events", pieces, out)
    streamed = {(r["arrival_seq"], r["box_no"]): r["row_num"] for r in spark.read.parquet(f"{out}/ledger_rows").collect()}
    whole = tempfile.mkdtemp(prefix="orderflow-landing-")
    for other in LANDED_TABLES:
        if other != "chat_events":
            shutil.copy(os.path.join(small_dir, f"{other}.parquet"), whole)
    pq.write_table(pa.concat_tables(pieces), os.path.join(whole, "chat_events.parquet"))
    batch_out = tempfile.mkdtemp(prefix="orderflow-out-")
    intake.intake_ledger_rows(spark, whole, out_dir=batch_out).count()
    batch = {(r["arrival_seq"], r["box_no"]): r["row_num"] for r in spark.read.parquet(f"{batch_out}/placed_staging").collect()}
    assert streamed == batch
    assert sorted(streamed) == [(1, 1), (1, 2), (2, 1)]
    assert streamed[(2, 1)] == streamed[(1, 2)] + 1 == streamed[(1, 1)] + 2
