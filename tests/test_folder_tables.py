"""Streams read a table that is stored as a folder of files, and give no rows while nothing has landed."""

from __future__ import annotations

from orderflow.plans import intake, orders
from orderflow.streaming import events, ledger, tracking
from tests.landed import fetched, land, minute
from tests.test_intake_recovery import posted, request, sheet
from tests.test_lifecycle import update


def filled(snapshot_id: int, tracking_no: str = "") -> dict:
    """A ledger row made up for the test, with its tracking number in column M."""
    cells = ["1", "Kim", "010-1", "04524", "1 Test Road", "1", "", "3/2", "3/9", "", "", "", tracking_no]
    return {"sheet_id": "s1", "snapshot_id": snapshot_id, "taken_at": minute(snapshot_id), "row_num": 2, "cells": cells}


def test_cell_changes(spark, tmp_path):
    rows = [filled(0), filled(1, "T-1"), filled(2, "T-1")]
    landed = land(spark, tmp_path / "landed", ledger_snapshots=rows)
    assert [tuple(r) for r in ledger.stream_cell_changes(spark, landed).collect()] == [("s1", "M", 2, "T-1", 1)]
    assert ledger.stream_cell_changes(spark, land(spark, tmp_path / "empty", holidays=[])).count() == 0


def test_expiring_dedup(spark, tmp_path):
    landed = land(spark, tmp_path / "landed", chat_events=[posted(1, "e1", "a"), posted(2, "e2", "b"), posted(3, "e3", "c")])
    assert sorted(r.event_key for r in events.stream_dedup_expiring(spark, landed).collect()) == ["e1", "e2", "e3"]
    assert events.stream_dedup_expiring(spark, land(spark, tmp_path / "empty", holidays=[])).count() == 0


def test_intake(spark, tmp_path):
    known = {"processed_keys": [], "ledger_snapshots": sheet("s1", ("Old", "010-0", "3/1", "3/2"))}
    posts = [posted(1, "e1", request("Kim", "010-1", 2)), posted(2, "e2", "hello"), posted(3, "e3", request("Lee", "010-2"))]
    landed = land(spark, tmp_path / "landed", chat_events=posts, **known)
    streamed = events.stream_intake_ledger(spark, landed)
    assert sorted((r.arrival_seq, r.box_no, r.name) for r in streamed.collect()) == [(1, 1, "Kim"), (1, 2, "Kim"), (3, 1, "Lee")]
    assert streamed.dtypes == intake.intake_ledger_rows(spark, landed).dtypes
    assert events.stream_intake_ledger(spark, land(spark, tmp_path / "empty", **known)).count() == 0
    talk = land(spark, tmp_path / "talk", chat_events=posts[1:2], **known)
    assert events.stream_intake_ledger(spark, talk).count() == 0


def test_monitor(spark, tmp_path):
    known = {"processed_keys": [], "send_receipts": []}
    landed = land(spark, tmp_path / "landed", ledger_snapshots=[filled(0), filled(1, "T-1")], **known)
    sent = ledger.stream_monitor_notices(spark, landed).collect()
    assert sorted((r.target, r.outcome) for r in sent) == [("chat", "ok"), ("gateway", "ok")]
    assert ledger.stream_monitor_notices(spark, land(spark, tmp_path / "empty", **known)).count() == 0


def test_tracking_merge(spark, tmp_path):
    feed = [update(1, "N1", "RECEIVED"), update(2, "N1", "SHIPPED", "T1"), update(3, "N2", "PICKING")]
    landed = land(spark, tmp_path / "landed", tracking_feed=feed)
    assert sorted((r.client_order_no, r.status, r.updates) for r in tracking.stream_tracking_merge(spark, landed).collect()) == [
        ("N1", "SHIPPED", 2), ("N2", "PICKING", 1),
    ]
    assert tracking.stream_tracking_merge(spark, land(spark, tmp_path / "empty", holidays=[])).count() == 0
