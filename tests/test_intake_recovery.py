"""Every chat request reaches the ledger once, wherever a run stops."""

from __future__ import annotations

from collections import Counter

import pytest

from orderflow.plans import intake
from orderflow.sinks import tables
from orderflow.sources.tables import SCHEMAS
from tests.landed import land, minute


def posted(seq, event_id, *lines):
    """A delivery of a chat message made up for the test."""
    event = {"type": "message", "subtype": None, "user": "U1", "channel": "C1", "ts": "1772424000.0", "text": "\n".join(lines), "attachments": None}
    return {"arrival_seq": seq, "received_at": minute(seq), "team_id": "T", "type": "event_callback", "event_id": event_id, "event_time": 1772424000, "event": event}


def request(name, phone, boxes=1, date="3/9"):
    return f"{name}|{phone}|(04524) 1 Test Road|{date}|{boxes}"


def sheet(sheet_id, *rows, snapshot=0):
    """Ledger rows made up for the test: a header, then (name, phone, received, desired)."""
    grid = [["", "name"], *[["", name, phone, "", "", "1", "", received, desired] for name, phone, received, desired in rows]]
    return [{"sheet_id": sheet_id, "snapshot_id": snapshot, "taken_at": minute(0), "row_num": at, "cells": cells} for at, cells in enumerate(grid, 1)]


def written(spark, out, sheet_id):
    """Names in the latest committed snapshot of a sheet, by row."""
    ledger = tables.committed(spark, out, "ledger_snapshot", SCHEMAS["ledger_snapshots"]).where(f"sheet_id = '{sheet_id}'").collect()
    last = max((r.snapshot_id for r in ledger), default=None)
    rows = {r.row_num: r.cells[1] for r in ledger if r.snapshot_id == last}
    assert sorted(rows) == list(range(1, len(rows) + 1))
    return [rows[at] for at in sorted(rows)]


def test_a_stop_after_any_write_neither_loses_nor_repeats_a_request(spark, tmp_path, monkeypatch):
    landed = land(
        spark, tmp_path / "landed",
        chat_events=[posted(1, "e1", request("Kim", "010-1", 2)), posted(2, "e2", "hello"), posted(3, "e3", request("Lee", "010-2"), request("Cho", "010-3"))],
        processed_keys=[], ledger_snapshots=sheet("s1", ("Old", "010-0", "3/1", "3/2")),
    )
    whole, stops = tables.write_parquet, 0
    while True:
        out, left = str(tmp_path / f"out-{stops}"), [stops]

        def stop(df, path, *more, left=left, **named):
            whole(df, path, *more, **named)
            left[0] -= 1
            if left[0] < 0:
                raise RuntimeError("stopped")

        with monkeypatch.context() as patch:
            patch.setattr(tables, "write_parquet", stop)
            try:
                intake.intake_ledger_rows(spark, landed, out_dir=out)
                finished = True
            except RuntimeError:
                finished = False
        intake.intake_ledger_rows(spark, landed, out_dir=out)
        assert written(spark, out, "s1") == ["name", "Old", "Kim", "Kim", "Lee", "Cho"]
        rows = tables.committed(spark, out, "ledger_rows", "name STRING").collect()
        assert Counter(r.name for r in rows) == {"Kim": 2, "Lee": 1, "Cho": 1}
        assert intake.intake_ledger_rows(spark, landed, out_dir=out).count() == 0
        if finished:
            break
        stops += 1
    assert stops >= 7


def test_lost_requests_are_found_and_written_once(spark, tmp_path):
    events = [
        posted(1, "e1", request("Kim", "010-1", 2), request("Kang", "010-9")),  # one of them is in the ledger, so its write succeeded
        posted(2, "e2", request("Lee", "010-2", 2), request("Seo", "010-3", 0), request("Cho", "010-4")),  # lost
        posted(3, "e3", request("Han", "010-5")),  # never processed
        posted(4, "e2", request("Lee", "010-2", 2)),  # delivered again
        posted(5, "e5", request("Yun", "010-6")),  # only in an old snapshot, so lost
        posted(6, "e6", request("Bae", "010-7")), posted(7, "e7", "no request"),
    ]
    day = "3/2"
    ledger = [
        *sheet("w1", ("Kim", " 010-1　", day, "3/9 "), ("Yun", "010-6", day, "3/9")),
        *sheet("w1", ("Kim", "010-1", day, "3/9"), ("Bae", "010-7", day, "3/10"), snapshot=1), *sheet("w2", ("Bae", "010-7", day, "3/9")),
    ]
    keys = [{"kind": "event", "key": key, "recorded_at": minute(1)} for key in ("e1", "e2", "e2", "e5", "e6", "e7")]
    keys.append({"kind": "m_cell", "key": "e3", "recorded_at": minute(1)})
    landed = land(spark, tmp_path / "landed", chat_events=events, processed_keys=keys, request_ledger=ledger)
    out = str(tmp_path / "out")
    got = intake.recover_lost_requests(spark, landed, out_dir=out)
    assert sorted((r.arrival_seq, r.line_no, r.box_no, r.name) for r in got.collect()) == [(2, 1, 1, "Lee"), (2, 1, 2, "Lee"), (2, 3, 1, "Cho"), (5, 1, 1, "Yun")]
    assert written(spark, out, "w2") == ["name", "Bae", "Lee", "Lee", "Cho", "Yun"]
    assert intake.recover_lost_requests(spark, landed, out_dir=out).count() == 0


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_recovered_rows_of_the_landed_tables(spark, request, tmp_path, folder):
    """The same rows by a plain comparison of events and ledger."""
    data = request.getfixturevalue(folder)
    known = {r.key for r in spark.read.parquet(f"{data}/processed_keys.parquet").where("kind = 'event'").collect()}
    ledger = [r for r in spark.read.parquet(f"{data}/request_ledger.parquet").collect() if r.row_num >= 2]
    there = {tuple((r.cells[at] or "").strip() if len(r.cells) > at else "" for at in (2, 7, 8)) for r in ledger}
    mine = [r for r in intake.parse_pickup_requests(spark, data).collect() if r.event_key in known]
    found = {r.event_key for r in mine if (r.phone, r.received_date, r.desired_date) in there}
    want = Counter((r.arrival_seq, r.line_no, box) for r in mine if r.event_key not in found for box in range(1, r.box_count + 1))
    out = str(tmp_path / "out")
    got = intake.recover_lost_requests(spark, data, out_dir=out).collect()
    assert Counter((r.arrival_seq, r.line_no, r.box_no) for r in got) == want and want
    assert intake.recover_lost_requests(spark, data, out_dir=out).count() == 0
