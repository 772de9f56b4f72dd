"""How much the jobs store and move: bodies are parsed once, moved once and stored compressed."""

import datetime
import pathlib

import pytest
from pyspark.sql import functions as F

from paystream.operators import bronze, duplicates, reports, silver
from paystream.plans.common import messages, prepare
from paystream.plans.reports import amount_outliers
from paystream.schemas import EVENT_COLUMNS, HOUR_COLUMNS, MESSAGE_SCHEMA


def _plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


def _sorted(rows):
    return sorted(map(str, rows.collect()))


@pytest.mark.parametrize("topic", [None, "transactions.raw", "transactions-hub"])
@pytest.mark.parametrize("odd", [False, True])
def test_chosen_fields_equal_those_of_the_snapshot(spark, sf0001, odd_dir, topic, odd):
    source = messages(spark, odd_dir if odd else sf0001)
    columns = [*HOUR_COLUMNS, "record_id", "time_fallback", "topic", "timestamp", *EVENT_COLUMNS]
    whole = bronze.landed_transactions(source)
    whole = whole if topic is None else whole.where(F.col("topic") == topic)
    assert _sorted(bronze.landed_fields(source, EVENT_COLUMNS, topic).select(*columns)) == _sorted(whole.select(*columns))


# Made up for the tests: bodies that land, some with odd values, and one of each kind that is rejected.
BODIES = [
    b'{"transaction_id": "a", "customer_id": 7, "amount": 9000.5, "status": "pending", "is_fraud": 1, "risk_score": 3}',
    b'{"transaction_id": "b", "customer_id": "7", "amount": NaN, "status": "completed", "is_fraud": 0, "risk_score": 12}',
    b'{"transaction_id": null, "amount": 12, "amount": 13, "is_fraud": 0}',
    b"{}",
    b'{"is_fraud": 1',
    b"[1]",
    b"\xff",
    None,
]


def _made_up_messages(spark):
    at = datetime.datetime(2025, 6, 1, 12)
    rows = [(None, body, "transactions.raw", 0, offset, at) for offset, body in enumerate(BODIES)]
    prepare(spark)
    return spark.createDataFrame([*rows, *rows[:5]], MESSAGE_SCHEMA)


def test_fields_read_before_copies_are_dropped_are_the_same(spark, odd_dir):
    for source in (_made_up_messages(spark), messages(spark, odd_dir), messages(spark, odd_dir).limit(0)):
        assert _sorted(silver.project_transactions(source, read_first=True)) == _sorted(silver.project_transactions(source))


def test_snapshot_fields_of_odd_bodies(spark):
    source, columns = _made_up_messages(spark), [*HOUR_COLUMNS, "record_id", *EVENT_COLUMNS]
    found = _sorted(bronze.landed_transactions(source).select(*columns))
    assert len(found) == 4 and found == _sorted(bronze.landed_fields(source, EVENT_COLUMNS).select(*columns))


def test_amount_outliers_parse_no_body_again_to_filter(spark, sf0001):
    after_snapshot, snapshot, _ = _plan(amount_outliers(spark, sf0001)).partition("SortAggregate")
    assert snapshot and "customer_id" in after_snapshot and "parseJson" not in after_snapshot


def test_velocity_reads_its_input_once(spark, sf0001):
    found = reports.customer_velocity(bronze.landed_fields(messages(spark, sf0001), ["event_time", "customer_id"]))
    assert _plan(found).count("FileScan") == 1


def test_lookups_of_texts_are_not_sent_to_every_task(spark):
    texts = spark.createDataFrame([("anna@x.test",), ("ana@x.test",), ("bo@x.test",)], "email string")
    found = duplicates._near_texts(texts, "email")
    assert "BroadcastHashJoin" not in _plan(found)
    assert [tuple(row) for row in found.collect()] == [("ana@x.test", "anna@x.test")]
