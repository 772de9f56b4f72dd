"""Reports given once by a stream of time slices, with a restart after each, against plain-Python readings."""

import datetime as dt
from collections import defaultdict

import brute
import pytest
from pyspark.sql import functions as F

from paystream.sources import runs
from paystream.sources.tables import read_messages
from paystream.streaming import watches
from paystream.streaming.topic import stream_table_files


def watched(spark, messages, folder, watch, slices=3):
    """What had been reported after each slice of broker time."""
    low, high = messages.select(F.min(F.unix_micros("timestamp")), F.max(F.unix_micros("timestamp"))).first()
    place = F.floor((F.unix_micros("timestamp") - low) * slices / (high - low + 1))
    reports = []
    for i in range(slices):
        messages.where(place == i).coalesce(1).write.parquet(f"{folder}/txn_messages-{i}.parquet")
        watches.run_watch(spark, stream_table_files(spark, folder, "txn_messages"), f"{folder}/out", watch)
        reports.append(watches.reported(spark, f"{folder}/out", watch).collect())
    return reports


def unsettled(rows, hours=24):
    """(id, start, customer, account, amount) of every wait over the limit."""
    limit, clock = dt.timedelta(hours=hours), max(r["timestamp"] for r in rows)
    states = defaultdict(list)
    for order, body in sorted(brute.accepted(rows), key=lambda m: m[0]):
        values = {name: brute.typed(body, name, kind) for name, kind in brute.FIELDS}
        if values["transaction_id"] is not None:
            states[values["transaction_id"]].append((order[0], values))
    found = []
    for name, versions in states.items():
        start = None
        for time, values in [*versions, (clock, {"status": None})]:
            if values["status"] == "pending":
                start = start or (time, values)
            elif start:
                if time - start[0] > limit:
                    found.append((name, start[0], *[start[1][c] for c in ("customer_id", "account_id", "amount")]))
                start = None
    return found


@pytest.mark.parametrize("odd", [False, True])
def test_unsettled_payments(spark, sf0001, odd_dir, scratch_dir, odd):
    messages = read_messages(spark, odd_dir if odd else sf0001)
    reports = watched(spark, messages, scratch_dir, watches.unsettled_payments())
    want = unsettled([r.asDict() for r in messages.collect()])
    assert want and sorted(map(tuple, reports[-1]), key=str) == sorted(want, key=str)
    for earlier, later in zip(reports, reports[1:]):
        assert set(earlier) <= set(later)
    still_open = {r["transaction_id"] for r in watches.still_open(spark, f"{scratch_dir}/out").collect()}
    last = {}
    for order, body in sorted(brute.accepted([r.asDict() for r in messages.collect()]), key=lambda m: m[0]):
        last[brute.typed(body, "transaction_id", "string")] = body.get("status")
    assert still_open == {name for name, status in last.items() if status == "pending" and name is not None}


def test_repeated_run_reports_the_same(spark, scratch_dir):
    for run in range(3):
        runs.carry(spark.range(run + 1), f"{scratch_dir}/state", run)
    assert runs.carried(spark, f"{scratch_dir}/state", 2)[0].count() == 2
    runs.carry(spark.range(5), f"{scratch_dir}/state", 2)
    state, after = runs.carried(spark, f"{scratch_dir}/state", 3)
    assert (state.count(), after) == (5, 2)


def _utc(text):
    clock = brute.written_clock(text)
    if clock is None:
        return None
    sign, hours, minutes = (text[-6], text[-5:-3], text[-2:]) if "T" in text and text[-6] in "+-" else ("+", 0, 0)
    shift = dt.timedelta(hours=int(hours), minutes=int(minutes))
    return clock - shift if sign == "+" else clock + shift


def test_merchant_windows_count_what_the_rule_says(spark, sf0001, scratch_dir):
    messages = read_messages(spark, sf0001)
    watch = watches.merchant_windows()
    reports = watched(spark, messages, scratch_dir, watch)
    assert reports[0] and len(reports[0]) < len(reports[-1])
    open_windows = watch.report(watches.still_open(spark, f"{scratch_dir}/out")).collect()
    windows = [*reports[-1], *open_windows]
    assert len({(r["merchant_id"], r["window_start"]) for r in windows}) == len(windows)
    counted = defaultdict(set)
    for r in messages.collect():
        reason, body, text = brute.classify(r["value"])
        instant = None if reason else _utc(body.get("event_time"))
        merchant = None if reason else body.get("merchant_id")
        if instant is None or type(merchant) is not int:
            continue
        start = instant.replace(minute=instant.minute // 5 * 5, second=0, microsecond=0)
        if r["timestamp"].astimezone(dt.timezone.utc).replace(tzinfo=None) <= start + dt.timedelta(days=1, minutes=5):
            counted[merchant, start].add(text)
    got = {
        (r["merchant_id"], r["window_start"].astimezone(dt.timezone.utc).replace(tzinfo=None)): r["transactions"]
        for r in windows
    }
    assert got == {k: len(v) for k, v in counted.items()}
