"""Draws, estimates, graph and stream reports over landed transactions against plain-Python computations."""

import datetime as dt
import hashlib
from collections import defaultdict
from decimal import Decimal

import pytest
from paystream.operators import dimensions, graph, sampling
from paystream.plans.common import ensure_checkpoint_dir

import brute
from landed_case import Case, same


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, sf0001, odd_dir):
    ensure_checkpoint_dir(spark)
    found = Case(spark, sf0001 if request.param == "sf0.001" else odd_dir)
    found.root = sf0001 if request.param == "sf0.001" else odd_dir
    return found


def drawn(seed, record_id, digits):
    return int(hashlib.md5(f"{seed}:{record_id}".encode()).hexdigest()[:digits], 16)


def test_draws(case):
    labelled = [r for r in case.records if r["is_fraud"] in (0, 1)]

    def status(r):
        x = drawn("status", r["key"][4], 8) % 100
        if r["is_fraud"]:
            return "completed" if x < 70 else "rejected"
        return "completed" if x < 94 else "pending" if x < 97 else "rejected"

    def amount(r):
        low, high = (200_000, 2_500_000) if r["is_fraud"] else (500, 500_000)
        return Decimal(low + drawn("amount", r["key"][4], 15) % (high - low + 1)) / 100

    same(sampling.assign_weighted(case.landed), [(*r["key"], r["is_fraud"], status(r)) for r in labelled])
    got = {tuple(r[:6]): r[6] for r in sampling.assign_in_range(case.landed).collect()}
    assert got == {(*r["key"], r["is_fraud"]): amount(r) for r in labelled}
    same(sampling.stratified_sample(case.landed), [
        (*r["key"], r["is_fraud"], 1.0 if r["is_fraud"] == 1 else 20.0)
        for r in case.records if r["is_fraud"] == 1 or drawn("sample", r["key"][4], 8) % 10_000 < 500
    ])


def near_rank(values, found, share):
    """Whether ``found`` is one of the values and stands at the share's rank, within 1 % or one value."""
    return found in values and abs(sum(v <= found for v in values) / len(values) - share) <= max(0.01, 1 / len(values))


def test_device_graph(case):
    devices = defaultdict(set)
    for r in case.records:
        if r["customer_id"] is not None and r["device_id"] is not None:
            devices[r["device_id"]].add(r["customer_id"])
    neighbours = defaultdict(set)
    for users in devices.values():
        for c in users:
            neighbours[c] |= users

    def reached(start, steps=None):
        seen, edge = set(start), set(start)
        while edge and steps != 0:
            edge = set().union(*(neighbours[c] for c in edge)) - seen
            seen |= edge
            steps = None if steps is None else steps - 1
        return seen

    want = []
    for c in neighbours:
        group = reached([c])
        want.append((c, min(group), len(group), sum(bool(users & group) for users in devices.values())))
    same(graph.component_summary(graph.edges(case.landed)), want)
    guilty = {r["customer_id"] for r in case.records if r["is_fraud"] == 1} - {None}
    one, two = reached(guilty, 1) - guilty, reached(guilty, 2)
    same(graph.fraud_exposure(case.landed), [(c, 1) for c in one] + [(c, 2) for c in two - one - guilty])


def test_table_rules(case):
    limits = dict.fromkeys(("first_name", "last_name", "city", "country", "merchant_category"), 100)
    limits |= {"email": 255, "merchant_name": 255, "customer_segment": 50, "account_type": 50, "status": 50, "currency": 10}
    want = []
    for name, table in case.stored.items():
        for key, row in table.items():
            for column, value in row.asDict().items():
                if isinstance(value, str) and len(value) > limits[column]:
                    want.append((name, key, column, "too_long"))
                if isinstance(value, int) and not -(2**31) <= value < 2**31:
                    want.append((name, key, column, "out_of_int_range"))
    same(dimensions.constraint_violations(case.tables), want)


@pytest.mark.parametrize("limit", [2, 4])
def test_nobody_gets_more_accounts_than_allowed(spark, limit):
    # Made up: customers 1 to 20, of whom 1 owns five accounts already, and forty-five accounts without an owner.
    customers = spark.createDataFrame([(c,) for c in range(1, 21)] * 2, "customer_id bigint")
    accounts = spark.createDataFrame([(1,)] * 5 + [(2,), (None,), (99,)], "customer_id bigint")
    rows = [(b, r, None) for b in range(9) for r in range(5)] + [(9, 1, 3)]
    batch = spark.createDataFrame(rows + rows[:7], "batch_id bigint, batch_row int, customer_id bigint")
    got = {tuple(r[:2]): r[2] for r in dimensions.draw_parent_within(batch, customers, accounts, limit).collect()}
    assert set(got) == {r[:2] for r in rows[:-1]}
    free = dict.fromkeys(range(1, 21), limit) | {1: 0, 2: limit - 1, 3: limit - 1}
    given = [c for c in got.values() if c is not None]
    assert len(given) == min(45, sum(free.values())) and all(given.count(c) <= free[c] for c in given)
    again = dimensions.draw_parent_within(batch.repartition(5), customers.repartition(3), accounts, limit)
    assert {tuple(r[:2]): r[2] for r in again.collect()} == got
