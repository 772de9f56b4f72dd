"""Plain-Python versions of the landing rules, used to check the Spark jobs on small tables."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

ISO = re.compile(
    r"^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.\d{1,6})?)?(Z|[+-](\d{2}):(\d{2}))?)?$"
)


def _last_wins(pairs):
    out = {}
    for k, v in pairs:
        out[k] = v
    return out


def classify(value: bytes | None):
    """(reject_reason, parsed body or None, text or None)."""
    if value is None:
        return "null_value", None, None
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return "invalid_utf8", None, None
    try:
        body = json.loads(text, object_pairs_hook=_last_wins, parse_constant=float)
    except (ValueError, RecursionError):
        return "invalid_json", None, text
    if not isinstance(body, dict):
        return "not_object", None, text
    return None, body, text


def written_clock(value):
    if not isinstance(value, str):
        return None
    m = ISO.match(value)
    if not m:
        return None
    y, mo, d, h, mi, s, _, oh, om = m.groups()
    if oh is not None and (int(oh) > 23 or int(om) > 59):
        return None
    try:
        return dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0))
    except ValueError:
        return None


def hour_of(body, broker_time: dt.datetime):
    clock = written_clock(body.get("event_time")) if body is not None else None
    fallback = clock is None
    if clock is None:
        clock = broker_time.astimezone(dt.timezone.utc).replace(tzinfo=None) if broker_time.tzinfo else broker_time
    return (str(clock.year), f"{clock.month:02d}", f"{clock.day:02d}", f"{clock.hour:02d}"), fallback


def record_id(body, topic, partition, offset):
    if "transaction_id" not in body:
        return f"{topic}-{partition}-{offset}"
    v = body["transaction_id"]
    if v is None:
        return "None"
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def typed(body, name, kind):
    v = body.get(name)
    if kind == "string":
        return v if isinstance(v, str) else None
    if kind == "int":
        if isinstance(v, bool) or not isinstance(v, int):
            return None
        return v if -(2**31) <= v < 2**31 else None
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    try:
        d = Decimal(str(v)) if isinstance(v, float) else Decimal(v)
        d = d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return d if abs(d) < Decimal(10) ** 10 else None


def snapshot(rows):
    """rows: dicts with value, topic, partition, offset, timestamp. Returns {(hour, record_id): (body, text, fb)}."""
    best = {}
    for r in rows:
        reason, body, text = classify(r["value"])
        if reason is not None:
            continue
        hour, fb = hour_of(body, r["timestamp"])
        rid = record_id(body, r["topic"], r["partition"], r["offset"])
        order = (r["timestamp"], r["topic"], r["partition"], r["offset"])
        key = (hour, rid)
        if key not in best or order > best[key][0]:
            best[key] = (order, body, text, fb)
    return {k: (v[1], v[2], v[3]) for k, v in best.items()}


FIELDS = [
    ("event_time", "string"), ("transaction_id", "string"), ("customer_id", "int"), ("account_id", "int"),
    ("merchant_id", "int"), ("merchant_category", "string"), ("transaction_type", "string"), ("channel", "string"),
    ("amount", "decimal"), ("currency", "string"), ("status", "string"), ("is_fraud", "int"), ("risk_score", "int"),
    ("device_id", "string"), ("ip_country", "string"), ("city", "string"), ("source_system", "string"), ("event_id", "string"),
]


def instant(value):
    """The written time as an aware datetime in UTC; None if it names no real time."""
    clock = written_clock(value)
    if clock is None:
        return None
    fraction = re.search(r"\.(\d+)", value)
    offset = re.search(r"\d{2}:\d{2}.*([+-])(\d{2}):(\d{2})$", value)
    shift = dt.timedelta(0)
    if offset:
        shift = dt.timedelta(hours=int(offset[2]), minutes=int(offset[3])) * (1 if offset[1] == "+" else -1)
    micros = int(fraction[1].ljust(6, "0")) if fraction else 0
    return clock.replace(tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros) - shift


def accepted(rows):
    """Distinct accepted messages as (delivery order, body)."""
    found = {}
    for r in rows:
        reason, body, _ = classify(r["value"])
        if reason is None:
            found[r["topic"], r["partition"], r["offset"]] = ((r["timestamp"], r["topic"], r["partition"], r["offset"]), body)
    return list(found.values())
