"""Change log, customer history and late dimension rows against plain-Python readings."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from paystream.operators import history, ordering
from paystream.plans import history as jobs
from paystream.schemas import CUSTOMER_COLUMNS
from paystream.sources.tables import read_messages, read_table

import brute


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, sf0001, odd_dir):
    return sf0001 if request.param == "sf0.001" else odd_dir


def test_places_and_neighbours_across_buckets(spark):
    rows = spark.range(1000).select((F.col("id") % 3).alias("k"), F.col("id").alias("v"))
    got = ordering.in_sequence(rows, ["k"], F.floor(F.col("v") / 7), ["v"]).collect()
    for r in got:
        assert r["place"] == r["v"] // 3 + 1
        assert (r["previous"] and r["previous"]["v"]) == (r["v"] - 3 if r["v"] >= 3 else None)
        assert (r["following"] and r["following"]["v"]) == (r["v"] + 3 if r["v"] < 997 else None)
    assert len(got) == 1000


def test_change_log(spark, folder):
    versions = defaultdict(list)
    for order, body in sorted(brute.accepted([r.asDict() for r in read_messages(spark, folder).collect()]), key=lambda m: m[0]):
        values = {name: brute.typed(body, name, kind) for name, kind in brute.FIELDS}
        if values["transaction_id"] is not None:
            versions[values["transaction_id"]].append((order, values))
    want = {}
    for name, states in versions.items():
        for i, (order, values) in enumerate(states):
            changed = None if i == 0 else [c for c, _ in brute.FIELDS if values[c] != states[i - 1][1][c]]
            want[name, i + 1] = (order, states[i + 1][0][0] if i + 1 < len(states) else None, values, changed)
    got = {}
    for r in jobs.silver_change_log(spark, folder).collect():
        order = (r["timestamp"], r["topic"], r["partition"], r["offset"])
        got[r["transaction_id"], r["version"]] = (order, r["replaced_at"], {c: r[c] for c, _ in brute.FIELDS}, r["changed_columns"])
    assert got == want


def test_customer_history(spark, folder):
    attributes = CUSTOMER_COLUMNS[1:]
    states = defaultdict(list)
    for r in read_table(spark, folder, "customers").collect():
        states[r["customer_id"]].append((None, None, [r[c] for c in attributes]))
    batches = {(r["batch_id"], r["batch_row"]): r for r in read_table(spark, folder, "customer_batches").collect()}
    for _, r in sorted(batches.items()):
        if r["customer_id"] is not None:
            states[r["customer_id"]].append((r["batch_id"], r["batch_time"], [r[c] for c in attributes]))
    want = set()
    for customer, found in states.items():
        kept = [s for i, s in enumerate(found) if i == 0 or s[2] != found[i - 1][2]]
        for i, (batch, start, values) in enumerate(kept):
            want.add((customer, i + 1, *values, batch, start, kept[i + 1][1] if i + 1 < len(kept) else None))
    got = [tuple(r) for r in jobs.customer_history(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want


def test_late_dimension_rows(spark):
    # Made up: customer 7 arrives with batch 3, customer 8 never, customer 1 was always there.
    at = [dt.datetime(2025, 1, day, tzinfo=dt.timezone.utc) for day in range(1, 5)]
    landed = spark.createDataFrame([(at[0], 7), (at[2], 7), (at[0], 8), (at[0], 1), (at[0], None)], "timestamp timestamp, customer_id int")
    stored = {"customers": spark.createDataFrame([(1,)], "customer_id long")}
    loaded = {"customers": spark.createDataFrame([(1, None), (7, 3)], "customer_id long, source_batch_id long")}
    batches = {"customers": spark.createDataFrame([(3, at[1]), (3, at[3])], "batch_id long, batch_time timestamp")}
    got = history.late_dimension_rows(landed, stored, loaded, batches).drop("arrived_at").collect()
    assert sorted(tuple(r) for r in got) == [("customers", 7, 2, 3, 1), ("customers", 8, 1, None, 0)]
