"""Reports over landed transactions and stored dimensions against plain-Python computations."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from paystream.operators import reports, silver

import brute
from landed_case import Case, same


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, sf0001, odd_dir):
    return Case(spark, sf0001 if request.param == "sf0.001" else odd_dir)


def spent(records):
    return sum((r["amount"] for r in records if r["status"] == "completed" and r["amount"] is not None), Decimal("0.00"))


def frauds(records):
    return sum(r["is_fraud"] == 1 for r in records)


def distinct(records, name):
    return len({r[name] for r in records} - {None})


def test_customer_daily_spend(case):
    same(reports.customer_daily_spend(case.landed), [
        (c, d, len(g), spent(g), max((r["amount"] for r in g if r["amount"] is not None), default=None))
        for (c, d), g in case.grouped("customer_id", "date").items() if c is not None
    ])


def test_fraud_rates(case):
    same(reports.fraud_rate_by_channel_type(case.landed), [(*k, len(g), frauds(g), frauds(g) / len(g)) for k, g in case.grouped("channel", "transaction_type").items()])
    same(reports.fraud_by_ip_country(case.landed), [
        (*k, len(g), frauds(g), sum((r["amount"] for r in g if r["is_fraud"] == 1 and r["amount"] is not None), Decimal("0.00")), frauds(g) / len(g))
        for k, g in case.grouped("ip_country").items()
    ])


def test_device_sharing(case):
    devices = case.grouped("device_id")
    for least in (2, 3):
        same(reports.device_sharing(case.landed, least), [
            (d, distinct(g, "customer_id"), len(g), frauds(g)) for (d,), g in devices.items() if d is not None and distinct(g, "customer_id") >= least
        ])


def test_dormant_accounts(case):
    used = {r["account_id"] for r in case.records}
    same(reports.dormant_accounts(case.landed, case.tables["accounts"]), [
        (a["account_id"], a["customer_id"], a["opened_at"]) for a in case.stored["accounts"].values() if a["status"] == "active" and a["account_id"] not in used
    ])


def test_customer_activity_summary(case):
    hour = lambda r: dt.datetime(*map(int, r["key"][:4]))
    same(reports.customer_activity_summary(case.landed), [
        (c, len(g), min(map(hour, g)), max(map(hour, g)), spent(g), frauds(g), distinct(g, "merchant_id"))
        for (c,), g in case.grouped("customer_id").items() if c is not None
    ])


def test_risk_score_histogram(case):
    found = Counter((r["is_fraud"], r["risk_score"] // 10 * 10) for r in case.records if r["is_fraud"] in (0, 1) and r["risk_score"] is not None)
    same(reports.risk_score_histogram(case.landed), [(*k, n) for k, n in found.items()])


def test_orphan_summary_daily(case):
    ids = {"customer_id": "customers", "account_id": "accounts", "merchant_id": "merchants"}
    same(reports.orphan_summary_daily(case.landed, *case.tables.values()), [
        (d, len(g), *(sum(r[i] is not None and r[i] not in case.stored[t] for r in g) for i, t in ids.items()), sum(any(r[i] is None for i in ids) for r in g))
        for (d,), g in case.grouped("date").items()
    ])


def test_merchant_fraud_concentration(case):
    ranked = sorted((-frauds(g), -len(g), m) for (m,), g in case.grouped("merchant_id").items() if m is not None)[:20]
    same(reports.merchant_fraud_concentration(case.landed), [(i, m, -f, -n, f / n) for i, (f, n, m) in enumerate(ranked, 1)])


def test_enriched_transactions(case):
    def attributes(table, key, *names):
        row = case.stored[table].get(key)
        return [None if row is None else row[n] for n in names]

    same(reports.enriched_transactions(case.landed, *case.tables.values()), [
        (
            *r["key"], r["amount"], r["is_fraud"],
            r["customer_id"], *attributes("customers", r["customer_id"], "customer_segment", "city"),
            r["account_id"], *attributes("accounts", r["account_id"], "account_type", "status", "currency"),
            r["merchant_id"], *attributes("merchants", r["merchant_id"], "merchant_name", "merchant_category"),
        )
        for r in case.records
    ])


def test_status_versions(case):
    versions = defaultdict(list)
    for (time, topic, partition, offset), body in brute.accepted(case.raw):
        if topic == "transactions.raw":
            versions[brute.record_id(body, topic, partition, offset)].append((time, partition, offset, brute.typed(body, "status", "string")))
    want = []
    for record_id, found in versions.items():
        told = [v[-1] for v in sorted(found, key=lambda v: v[:3]) if v[-1] is not None]
        if len(set(told)) > 1:
            want.append((record_id, len(found), sorted(set(told)), told[0], told[-1]))
    same(silver.status_versions(case.messages), want)
