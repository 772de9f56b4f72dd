"""The as-of join, the audit sample and the reporting cube against plain-Python readings."""

import collections
import datetime as dt
import hashlib
import itertools
import math
from decimal import Decimal

import pytest

import brute
from paystream.operators import as_of, reports, sampling
from paystream.plans import history, silver
from paystream.sources.tables import read_messages

UTC = dt.timezone.utc


@pytest.fixture(params=["sf0001", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("span", [3600, 10**9])
def test_customer_at_transaction(spark, folder, monkeypatch, span):
    monkeypatch.setattr(as_of, "SPAN_SECONDS", span)
    versions = collections.defaultdict(list)
    for v in history.customer_history(spark, folder).orderBy("version").collect():
        versions[v.customer_id].append(v)
    broker = {}
    for r in sorted(read_messages(spark, folder).collect(), key=lambda r: (r.timestamp, r.topic, r.partition, r.offset)):
        reason, body, _ = brute.classify(r["value"])
        if reason is None:
            broker[brute.hour_of(body, r["timestamp"])[0], brute.record_id(body, r["topic"], r["partition"], r["offset"])] = r["timestamp"]
    expected = set()
    for (hour, record_id), (body, _, fallback) in brute.snapshot([r.asDict() for r in read_messages(spark, folder).collect()]).items():
        customer = brute.typed(body, "customer_id", "int")
        at = broker[hour, record_id].replace(tzinfo=UTC) if fallback else brute.instant(body["event_time"])
        held = [v for v in versions[customer] if v.valid_from is None or v.valid_from.replace(tzinfo=UTC) <= at]
        now = held[-1] if held else None
        values = (now.version, now.customer_segment, now.city, now.country, now.risk_score, versions[customer][-1].version > now.version) if now else (None,) * 6
        expected.add((*hour, record_id, customer, at.replace(tzinfo=None), *values))
    found = history.customer_at_transaction(spark, folder)
    assert found.columns[6:] == ["instant", "customer_version", "customer_segment", "customer_city", "customer_country", "customer_risk_score", "superseded"]
    assert {tuple(r) for r in found.collect()} == expected


def test_audit_sample(spark):
    """Made-up amounts; a smaller sample is the beginning of a larger one, and shares follow the amounts."""
    rows = [(f"t{i}", Decimal(i % 5 * 100)) for i in range(4000)] + [("none", None), ("minus", Decimal(-5))]
    transactions = spark.createDataFrame(rows, "transaction_id string, amount decimal(12,2)")
    scores = []
    for name, amount in rows:
        if amount and amount > 0:
            share = (int(hashlib.md5(f"audit:{name}".encode()).hexdigest()[:15], 16) + 0.5) / 16**15
            scores.append((-math.log(share) / float(amount), name, amount))
    expected = [(n, name, amount) for n, (_, name, amount) in enumerate(sorted(scores), 1)]
    draw = lambda size: [tuple(r) for r in sampling.audit_sample(transactions, size).orderBy("draw").collect()]
    assert draw(400) == expected[:400]
    assert draw(9) == expected[:9]
    assert draw(10_000) == expected
    amounts = collections.Counter(int(amount) for _, _, amount in expected[:400])
    assert amounts[400] > 2.5 * amounts[100]


def test_cube(spark, folder):
    rows = silver.conform_transactions(spark, folder).collect()
    groups = collections.defaultdict(list)
    for r in rows:
        values = {"day": r.event_time and r.event_time.date(), "merchant_category": r.merchant_category, "channel": r.channel}
        for size in range(4):
            for used in itertools.combinations(values, size):
                groups[(",".join(used), *(values[c] if c in used else None for c in values))].append(r)
    expected = set()
    for key, some in groups.items():
        spent = sum((r.amount for r in some if r.status == "completed" and r.currency == "PLN" and r.amount is not None), Decimal("0.00"))
        expected.add((*key, len(some), spent, sum(r.is_fraud == 1 for r in some), len({r.customer_id for r in some} - {None})))
    found = [tuple(r) for r in silver.gold_transaction_cube(spark, folder).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_cube_of_nothing(spark, folder):
    assert reports.transaction_cube(silver.conform_transactions(spark, folder).where("false")).count() == 0
