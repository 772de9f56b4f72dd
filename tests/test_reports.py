"""Reports over landed transactions against plain-Python computations over a plain-Python landing."""

import datetime as dt
import decimal
import statistics
from collections import defaultdict

import pytest

from paystream.functions import json_body
from paystream.operators import bronze, reports
from paystream.sources.tables import read_messages

import brute


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, sf0001, odd_dir):
    json_body.prepare_session(spark)
    messages = read_messages(spark, sf0001 if request.param == "sf0.001" else odd_dir)
    snap = brute.snapshot([r.asDict() for r in messages.collect()])
    records = []
    for (hour, record_id), (body, _text, fallback) in snap.items():
        row = {n: brute.typed(body, n, k) for n, k in [
            ("customer_id", "int"), ("account_id", "int"), ("merchant_id", "int"), ("amount", "decimal(12,2)"), ("status", "string"),
            ("is_fraud", "int"), ("device_id", "string"), ("risk_score", "int"), ("event_time", "string"),
        ]}
        row.update(hour=hour, record_id=record_id, fallback=fallback)
        records.append(row)
    return bronze.landed_transactions(messages), records


def _rows(df):
    return [r.asDict() for r in df.collect()]


def _money(x):
    return decimal.Decimal(x).quantize(decimal.Decimal("0.01"))


def test_hourly_totals(case):
    landed, records = case
    want = defaultdict(lambda: [0, 0, decimal.Decimal(0)])
    for r in records:
        w = want[r["hour"]]
        w[0] += 1
        w[1] += r["is_fraud"] == 1
        w[2] += r["amount"] or 0
    got = {(r["year"], r["month"], r["day"], r["hour"]): [r["records"], r["frauds"], r["amount"]] for r in _rows(reports.hourly_totals(landed))}
    assert got == {k: [v[0], v[1], _money(v[2])] for k, v in want.items()}


def test_merchant_daily_totals(case):
    landed, records = case
    want = defaultdict(lambda: [0, decimal.Decimal(0), 0, set()])
    for r in records:
        y, m, d, _ = r["hour"]
        w = want[(r["merchant_id"], dt.date(int(y), int(m), int(d)))]
        w[0] += 1
        if r["status"] == "completed" and r["amount"] is not None:
            w[1] += r["amount"]
        w[2] += r["is_fraud"] == 1
        if r["customer_id"] is not None:
            w[3].add(r["customer_id"])
    got = {(r["merchant_id"], r["date"]): [r["transactions"], r["completed_amount"], r["frauds"], r["distinct_customers"]]
           for r in _rows(reports.merchant_daily_totals(landed))}
    assert got == {k: [v[0], _money(v[1]), v[2], len(v[3])] for k, v in want.items()}


def _instant(text):
    if text is None or len(text) < 10:
        return None
    t = text.replace(" ", "T")
    if len(t) == 10:
        t += "T00:00:00"
    if t.endswith("Z"):
        t = t[:-1] + "+00:00"
    try:
        v = dt.datetime.fromisoformat(t)
    except ValueError:
        return None
    return v if v.tzinfo else v.replace(tzinfo=dt.timezone.utc)


def test_customer_velocity(case):
    landed, records = case
    times = defaultdict(list)
    for r in records:
        if r["customer_id"] is None or r["fallback"]:
            continue
        t = _instant(r["event_time"])
        if t is not None:
            times[r["customer_id"]].append(t)
    want = {}
    for c, ts in times.items():
        ts.sort()
        want[c] = max(sum(1 for u in ts if t <= u < t + dt.timedelta(minutes=10)) for t in ts)
    got = {r["customer_id"]: r["max_in_10_minutes"] for r in _rows(reports.customer_velocity(landed))}
    assert got == want


def test_amount_outliers(case):
    landed, records = case
    by_customer = defaultdict(list)
    for r in records:
        if r["customer_id"] is not None and r["amount"] is not None:
            by_customer[r["customer_id"]].append(r)
    want = set()
    for c, rs in by_customer.items():
        if len(rs) < 5:
            continue
        xs = [float(r["amount"]) for r in rs]
        mean, sd = statistics.fmean(xs), statistics.stdev(xs)
        want |= {(r["hour"], r["record_id"]) for r in rs if sd > 0 and (float(r["amount"]) - mean) / sd > 3}
    got = {((r["year"], r["month"], r["day"], r["hour"]), r["record_id"]) for r in _rows(reports.amount_outliers(landed))}
    assert got == want


def test_top_merchants_by_amount(case):
    landed, records = case
    per = defaultdict(decimal.Decimal)
    for r in records:
        if r["merchant_id"] is None:
            continue
        y, m, d, _ = r["hour"]
        key = (dt.date(int(y), int(m), int(d)), r["merchant_id"])
        per[key] += r["amount"] if r["status"] == "completed" and r["amount"] is not None else 0
    by_day = defaultdict(list)
    for (day, merchant), amount in per.items():
        by_day[day].append((-amount, merchant))
    want = set()
    for day, items in by_day.items():
        for rank, (neg, merchant) in enumerate(sorted(items)[:10], start=1):
            want.add((day, rank, merchant, _money(-neg)))
    got = {(r["date"], r["rank"], r["merchant_id"], r["completed_amount"]) for r in _rows(reports.top_merchants_by_amount(landed))}
    assert got == want


def test_merchant_hourly_velocity(case):
    landed, records = case
    hourly = defaultdict(lambda: [0, decimal.Decimal(0)])
    for r in records:
        if r["merchant_id"] is not None:
            total = hourly[r["merchant_id"], r["hour"]]
            total[0] += 1
            total[1] += r["amount"] or 0
    usual = {
        m: [statistics.median(v[i] for (n, _), v in hourly.items() if n == m) for i in (0, 1)] for m in {m for m, _ in hourly}
    }
    want = {
        (m, *hour): (n, _money(a), float(usual[m][0]), float(usual[m][1]), n > 3 * usual[m][0] and a > 3 * usual[m][1])
        for (m, hour), (n, a) in hourly.items()
    }
    rows = reports.merchant_hourly_velocity(landed).collect()
    assert {tuple(r[:5]): (r[5], r[6], r[7], pytest.approx(r[8]), r[9]) for r in rows} == want


def test_account_owner_drift(spark, case):
    landed, records = case
    accounts = sorted({r["account_id"] for r in records if r["account_id"] is not None})
    # Made-up owners: none for every third account, else a customer that its records name.
    named = {r["account_id"]: r["customer_id"] for r in records if r["customer_id"] is not None}
    owner = {a: None if i % 3 == 0 else named.get(a) for i, a in enumerate(accounts)}
    want = defaultdict(lambda: [0, []])
    owned = defaultdict(int)
    for r in records:
        account, customer = r["account_id"], r["customer_id"]
        if account is None or customer is None:
            continue
        if owner[account] == customer:
            owned[account] += 1
        else:
            want[account, customer][0] += 1
            want[account, customer][1].append(dt.datetime(*map(int, r["hour"])))
    table = spark.createDataFrame(list(owner.items()), "account_id bigint, customer_id bigint")
    got = {(r[0], r[1]): tuple(r[2:]) for r in reports.account_owner_drift(landed, table).collect()}
    assert got == {(a, c): (owner[a], n, owned[a], min(h), max(h)) for (a, c), (n, h) in want.items()}
