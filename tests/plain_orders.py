"""Plain-Python reading of the order rules, written independently of the Spark code.

Used by the tests as a brute-force check on small tables: each landed response
body is parsed with ``json`` and the canonical order, item, rejection, outbound
and flat-shipment rules are applied one record at a time.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

MISSING = object()
_INT = re.compile(r"^[+-]?[0-9]+$", re.ASCII)
_NUM = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$", re.ASCII)
_WS = "\t\n\x0b\x0c\r \x85\xa0                　"


def strip(s: str) -> str:
    return s.strip(_WS)


def truthy(v, containers: bool = True) -> bool:
    if v is MISSING or v is None or v is False:
        return False
    if v is True:
        return True
    if isinstance(v, (int, float)):
        return v != 0
    if isinstance(v, str):
        return v != ""
    if isinstance(v, (list, dict)):
        return bool(v) if containers else True
    return True


def first(o: dict, keys, containers: bool = True):
    for k in keys:
        v = o.get(k, MISSING)
        if truthy(v, containers):
            return v
    return MISSING


def text(v):
    if v is MISSING or v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, int):
        return str(v)
    if isinstance(v, float):
        return repr(v)
    return None


def first_text(o, keys, default="", containers=True):
    t = text(first(o, keys, containers))
    return default if t is None else t


def to_int(v):
    if isinstance(v, bool) or v is None or v is MISSING:
        return None
    if isinstance(v, (int, float)):
        return int(v) if math.isfinite(v) else None
    if isinstance(v, str) and _INT.match(strip(v)):
        return int(strip(v))
    return None


def to_float(v):
    if isinstance(v, bool) or v is None or v is MISSING:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and _NUM.match(strip(v)):
        return float(strip(v))
    return None


def order_list(body: str, keys=("orders", "data"), self_as_order=True):
    """``self_as_order`` also tells whether a bare list is one of orders: flat responses allow neither."""
    try:
        v = json.loads(body)
    except Exception:
        return []
    if isinstance(v, list) and self_as_order:
        return v
    if isinstance(v, dict):
        for k in keys:
            if isinstance(v.get(k), list):
                return v[k]
        return [v] if self_as_order else []
    return []


def orders(responses, endpoint="orders", keys=("orders", "data"), self_as_order=True):
    """(response row, order_pos, order) for object orders of successful responses."""
    for r in responses:
        if r["endpoint"] != endpoint or r["http_status"] != 200:
            continue
        for pos, o in enumerate(order_list(r["body"], keys, self_as_order), 1):
            if isinstance(o, dict):
                yield r, pos, o


ITEM_LISTS = ("items", "orderItems", "order_items", "products", "orderProducts")


def as_list(v):
    if isinstance(v, list):
        return v
    if isinstance(v, dict):
        return [v]
    return []


def item(x: dict):
    """(canonical item dict, failure or None)."""
    q = x.get("quantity", MISSING)
    if q is MISSING:
        src = MISSING
    elif truthy(q):
        src = q
    elif truthy(x.get("qty", MISSING)):
        src = x["qty"]
    else:
        src = MISSING
    quantity = 1 if src is MISSING else to_int(src)
    fail = None
    if src is not MISSING and quantity is None:
        fail = "quantity"

    def num(keys, label):
        nonlocal fail
        v = first(x, keys)
        if v is MISSING:
            return 0.0
        f = to_float(v)
        if f is None and fail is None:
            fail = label
        return f if f is not None else 0.0

    unit = num(("unitPrice", "unit_price"), "unit")
    total = num(("totalPrice", "total_price"), "total")
    weight = num(("weight",), "weight")
    if fail is None and total == 0 and unit > 0:
        total = unit * quantity
    return {
        "original_code": first_text(x, ("productCode", "product_code", "sku", "itemCode", "optionCode")),
        "product_name": first_text(x, ("productName", "product_name", "itemName", "name")),
        "option_name": first_text(x, ("optionName", "option_name", "optionText")),
        "quantity": quantity,
        "unit_price": unit,
        "total_price": total,
        "weight": weight,
        "size": first_text(x, ("size", "dimensions")),
    }, fail


def canonical(o: dict):
    """(items with positions, rejected?) of one order."""
    items, rejected = [], False
    for pos, x in enumerate(as_list(first(o, ITEM_LISTS)), 1):
        if isinstance(x, dict):
            it, fail = item(x)
            rejected = rejected or fail is not None
            items.append((pos, it))
    st = first(o, ("shippingType", "delivery_type"))
    if st is not MISSING and not isinstance(st, str):
        rejected = True
    return items, rejected


_ORDER_FORMS = (
    (re.compile(r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$", re.ASCII), True),
    (re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:Z|[+-]\d{2}:?\d{2})?$", re.ASCII), True),
    (re.compile(r"^(\d{4})/(\d{2})/(\d{2}) (\d{2}):(\d{2})$", re.ASCII), False),
    (re.compile(r"^(\d{4})-(\d{2})-(\d{2})$", re.ASCII), False),
    (re.compile(r"^(\d{4})(\d{2})(\d{2})$", re.ASCII), False),
)


def parse_order_time(v):
    if not isinstance(v, str):
        return None
    s = strip(v)
    for pattern, _ in _ORDER_FORMS:
        m = pattern.match(s)
        if m:
            g = [int(x) for x in m.groups()] + [0, 0, 0]
            try:
                return dt.datetime(g[0], g[1], g[2], g[3], g[4], g[5])
            except ValueError:
                return None
    return None


def order_date(o: dict, as_of: dt.datetime):
    raw = first(o, ("orderDate", "order_date", "createdAt", "created_at"))
    if raw is MISSING:
        return as_of.strftime("%Y-%m-%d %H:%M:%S")
    parsed = parse_order_time(raw)
    return parsed.strftime("%Y-%m-%d %H:%M:%S") if parsed else text(raw)


def urgency(o: dict) -> str:
    st = first(o, ("shippingType", "delivery_type"))
    s = (st if isinstance(st, str) else "").lower()
    return "URGENT" if any(w in s for w in ("급송", "특급", "express")) else "NORMAL"
