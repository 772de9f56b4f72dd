import datetime as dt

import pytest

from paystream.functions import json_body
from paystream.operators import bronze
from paystream.schemas import EVENT_FIELDS
from paystream.sources.tables import read_messages

import brute


def _rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def messages(request, spark, sf0001, odd_dir):
    json_body.prepare_session(spark)
    return read_messages(spark, sf0001 if request.param == "sf0.001" else odd_dir)


def test_reject_reasons_match_strict_json(spark, messages):
    log = bronze.landing_log(messages)
    got = {(r["topic"], r["partition"], r["offset"]): r["reject_reason"] for r in _rows(log)}
    want = {}
    for r in _rows(messages):
        want[(r["topic"], r["partition"], r["offset"])] = brute.classify(r["value"])[0]
    assert got == want


def test_snapshot_matches_last_write_per_hour_and_id(spark, messages):
    snap = bronze.landed_transactions(messages)
    got = {((r["year"], r["month"], r["day"], r["hour"]), r["record_id"]): r for r in _rows(snap)}
    want = brute.snapshot(_rows(messages))
    assert set(got) == set(want)
    for key, (body, text, fallback) in want.items():
        row = got[key]
        assert row["body"] == text.replace("\r", " ").replace("\n", " ")
        assert row["time_fallback"] == fallback
        for name, kind in EVENT_FIELDS:
            assert row[name] == brute.typed(body, name, kind), (key, name)


def test_hand_made_bodies_are_judged_like_a_strict_parser(spark):
    json_body.prepare_session(spark)
    # Made-up message bodies covering the edge cases of the rules.
    bodies = [
        b'{"a":1}', b' {"a":1} \n', b'{"a":1} x', b"{'a':1}", b'{"a":1}{"b":2}', b"", b"   ", b"[1,2]",
        b'"text"', b"42", b"NaN", b'{"a":NaN}', b'{"a":1,"a":2}', b"\xff\xfe{}", None, b'{"a":"x\ny"}',
        b'{\n"a":\n1\n}', b"1],[2", b"[1,]", b'{"a":1,}', b"null",
    ]
    ts = dt.datetime(2025, 6, 1, 12, 0, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame(
        [(None, b, "t", 0, i, ts) for i, b in enumerate(bodies)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp",
    )
    got = {r["offset"]: r["reject_reason"] for r in bronze.landing_log(df).collect()}
    want = {i: brute.classify(b)[0] for i, b in enumerate(bodies)}
    assert got == want
