"""Small landed tables for tests, written as the jobs read them."""

from __future__ import annotations

import datetime as dt
import json

from orderflow.sources.tables import SCHEMAS

START = dt.datetime(2026, 3, 2, 4, 0)


def minute(n: int) -> dt.datetime:
    return START + dt.timedelta(minutes=n)


def land(spark, folder, **tables) -> str:
    """Write each table's rows (dicts; missing columns are null) into ``folder`` and return its path."""
    for name, rows in tables.items():
        schema = spark.createDataFrame([], SCHEMAS[name]).schema
        data = [tuple(row.get(c) for c in schema.names) for row in rows]
        spark.createDataFrame(data, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)


def fetched(response_id: int, run_id: str, body, endpoint: str = "orders", at: int | None = None, **more) -> dict:
    """One response of the shop's API, made up for the test."""
    text = body if isinstance(body, str) else json.dumps(body)
    return {"response_id": response_id, "run_id": run_id, "endpoint": endpoint, "request_params": "{}", "http_status": 200,
            "fetched_at": minute(response_id if at is None else at), "body": text, **more}


def receipt(receipt_id: int, key: str, outcome: str = "ok", target: str = "warehouse", **more) -> dict:
    return {"receipt_id": receipt_id, "target": target, "message_key": key, "run_id": "r", "attempted_at": minute(receipt_id), "outcome": outcome, **more}


def mapping(source: str = "sheet", **codes: str) -> list[dict]:
    """Rows of one SKU mapping sheet with its header."""
    rows = [("SKU", "group"), *codes.items()]
    return [{"source": source, "row_num": at, "source_sku": a, "target_sku": b} for at, (a, b) in enumerate(rows, 1)]
