"""Each job with expected-result SQL gives the same rows as that SQL in DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from orderflow.oracles import ORACLES
from orderflow.plans import flat, intake, monitor, orders, workbooks
from tests.conftest import assert_same_rows, data_root, duck, rows_of

JOBS = {
    "scan_chat_events": intake.scan_chat_events,
    "event_keys": intake.event_keys,
    "dedup_events": intake.dedup_events,
    "message_texts": intake.message_texts,
    "request_lines": intake.request_lines,
    "parse_pickup_requests": intake.parse_pickup_requests,
    "received_dates": intake.received_dates,
    "expand_boxes": intake.expand_boxes,
    "daily_pickup_volume": intake.daily_pickup_volume,
    "intake_ledger_rows": intake.intake_ledger_rows,
    "order_details": orders.order_details,
    "late_event_report": intake.late_event_report,
    "first_empty_row": intake.first_empty_row,
    "ledger_named": monitor.ledger_named,
    "watched_cells": monitor.watched_cells,
    "changed_cells": monitor.changed_cells,
    "enrich_changes": monitor.enrich_changes,
    "notice_eligible": monitor.notice_eligible,
    "unsent_notices": monitor.unsent_notices,
    "merge_change_feeds": monitor.merge_change_feeds,
    "clean_desired_dates": monitor.clean_desired_dates,
    "ledger_turnaround": monitor.ledger_turnaround,
    "pickup_backlog": monitor.pickup_backlog,
    "ledger_history": monitor.ledger_history,
    "intake_reconciliation": intake.intake_reconciliation,
    "monitor_notices": monitor.monitor_notices,
    "notice_delivery_report": orders.notice_delivery_report,
    "notice_retry_queue": orders.notice_retry_queue,
    "duplicate_shipments": orders.duplicate_shipments,
    "key_ledger": orders.key_ledger,
    "outbound_status": orders.outbound_status,
    "business_slots": orders.business_slots,
    "build_sku_dimension": orders.build_sku_dimension,
    "first_nonempty_mapping": orders.first_nonempty_mapping,
    "audit_sku_mapping": orders.audit_sku_mapping,
    "scan_sku_csv": orders.scan_sku_csv,
    "tracking_latest": flat.tracking_latest,
    "harmonize_export": workbooks.harmonize_export,
    "conform_to_template": workbooks.conform_to_template,
    "project_pairs": workbooks.project_pairs,
    "sheet_rows": workbooks.sheet_rows,
}


def test_every_oracle_has_a_job():
    assert set(ORACLES) <= set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_oracle(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    con = duck(data_dir)
    rel = con.execute(ORACLES[name])
    cols = [d[0] for d in rel.description]
    expected = rows_of_duck(rel.fetchall())
    actual = rows_of(JOBS[name](spark, data_dir), cols)
    assert_same_rows(actual, expected, f"{name}@{folder}")


def rows_of_duck(rows):
    from collections import Counter

    from tests.conftest import _norm

    return Counter(tuple(_norm(v) for v in r) for r in rows)
