"""Gaps between complete fetches, against a second-by-second reading of made-up windows."""

from __future__ import annotations

import datetime as dt
import json
import random

from orderflow.plans import orders
from tests.landed import fetched, land

DAY = dt.datetime(2026, 3, 2, 23, 59, 50)


def asked(response_id, run, first, last, page=0, size=2, entries=1, endpoint="orders", http=200, **params):
    """A request for seconds ``first`` to ``last`` after DAY whose answer lists ``entries`` orders."""
    at = {key: str(DAY + dt.timedelta(seconds=n)) for key, n in (("from", first), ("to", last))}
    body = {"data": [{"orderNo": str(n)} for n in range(entries)]}
    query = {"status": "PAY_DONE", **at, "size": size, "page": page, **params}
    return fetched(response_id, run, body, endpoint, http_status=http, request_params=json.dumps(query))


def gaps_of(spark, folder, rows):
    found = orders.backfill_order_fetches(spark, land(spark, folder / "landed", shop_responses=rows), out_dir=str(folder / "out"))
    return sorted((r.endpoint, int((r.gap_from - DAY).total_seconds()), int((r.gap_to - DAY).total_seconds()), r.seconds, r.failed_windows)
                  for r in found.collect())


def test_gaps_by_kind_of_failure(spark, tmp_path):
    rows = [
        asked(1, "a", 0, 4), asked(2, "a", 5, 9, http=502), asked(3, "b", 12, 20, entries=2), asked(4, "b", 12, 20, page=1, entries=0),
        asked(5, "c", 21, 30, entries=2), asked(6, "c", 21, 30, page=2), asked(7, "d", 31, 31), asked(8, "d", 40, 45, entries=2),
        asked(9, "e", 60, 70, status="CANCEL_DONE"), asked(10, "e", 70, 60), asked(11, "e", 60, 70, page=-1), asked(12, "e", 60, 70, size=None),
        {**asked(13, "f", 41, 45), "body": "<html>"}, asked(14, "a", 0, 4), asked(15, "x", 3, 3, endpoint="flat_orders"),
        {**asked(16, "g", 60, 70), "request_params": None}, {**asked(17, "g", 60, 70), "request_params": "[1]"},
    ]
    assert gaps_of(spark, tmp_path, rows) == [("orders", 5, 11, 7, 1), ("orders", 21, 30, 10, 1), ("orders", 32, 45, 14, 2)]
    sent = [json.loads(r.payload) for r in spark.read.parquet(str(tmp_path / "out" / "shop_outbox")).collect()]
    assert {"status": "PAY_DONE", "from": "2026-03-02 23:59:55", "to": "2026-03-03 00:00:01", "size": 100, "page": 0} in sent and len(sent) == 3
    # Answers to these requests close the gaps.
    again = [asked(100 + n, "h", first, last) for n, (_, first, last, *_) in enumerate(gaps_of(spark, tmp_path, rows))]
    assert gaps_of(spark, tmp_path, rows + again) == []


def test_random_windows_second_by_second(spark, tmp_path):
    pick = random.Random(5)
    rows = []
    for n in range(160):
        first = pick.randrange(0, 400_000, 500)
        rows.append(asked(n, f"r{n % 40}", first, first + pick.choice([0, 499, 3000, 90_000 if n % 20 == 0 else 700]), page=pick.choice([0, 0, 0, 1]),
                          entries=pick.choice([0, 1, 2]), http=pick.choice([200, 200, 429]), endpoint=pick.choice(["orders", "flat_orders"])))
    windows: dict = {}
    for r in rows:
        query = json.loads(r["request_params"])
        pages = windows.setdefault((r["endpoint"], r["run_id"], query["from"], query["to"]), {})
        if r["http_status"] == 200:
            short = len(json.loads(r["body"])["data"]) < query["size"]
            pages[query["page"]] = pages.get(query["page"], False) or short
    expected = []
    for endpoint in ("orders", "flat_orders"):
        good, bad = [], []
        for (e, _, a, b), pages in windows.items():
            if e == endpoint:
                span = tuple(int((dt.datetime.fromisoformat(x) - DAY).total_seconds()) for x in (a, b))
                (good if any(short and all(q in pages for q in range(p)) for p, short in pages.items()) else bad).append(span)
        low, high = min(a for a, _ in good + bad), max(b for _, b in good + bad)
        free = set(range(low, high + 1)).difference(*[range(a, b + 1) for a, b in good])
        for a in sorted(s for s in free if s - 1 not in free):
            b = a
            while b + 1 in free:
                b += 1
            expected.append((endpoint, a, b, b - a + 1, sum(x <= b and y >= a for x, y in bad)))
    assert gaps_of(spark, tmp_path, rows) == sorted(expected) and len(expected) > 20


def test_no_fetches(spark, tmp_path):
    assert gaps_of(spark, tmp_path, []) == []
