"""Cleaning of current-state transactions, field reads of bodies with NaN, and the relayed JSON text."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from paystream.functions import json_body, json_text
from paystream.operators import bronze, conform
from paystream.plans.silver import conform_transactions, silver_transactions

import brute


def cleaned(spark, **fields):
    json_body.prepare_session(spark)
    text = json.dumps({"transaction_id": "t"} | fields)
    return conform.conform(spark.createDataFrame([("t", text)], "transaction_id string, raw_json string")).first()


def test_values_are_mended_and_reported(spark):
    # Made-up event with misspelt values, numbers as text and values beyond repair.
    row = cleaned(
        spark, event_time="2025-06-01 10:00:00.5+19:30", customer_id=" 55 ", account_id="-3", merchant_id="99999999999", amount="-12.505",
        channel=" Mobile", ip_country="pl", status="bliK", currency="eur ", city=" Lódź ", device_id=5, is_fraud=None,
    )
    assert row["event_time"].astimezone(dt.timezone.utc) == dt.datetime(2025, 5, 31, 14, 30, 0, 500000, dt.timezone.utc)
    assert (row["customer_id"], row["account_id"], row["merchant_id"], row["amount"]) == (55, None, None, Decimal("-12.51"))
    assert (row["channel"], row["ip_country"], row["status"], row["currency"]) == ("mobile", "PL", None, "EUR")
    assert row["city"] == "Lódź"
    assert row["repaired"] == ["amount", "channel", "city", "currency", "customer_id", "ip_country"]
    assert row["unfit"] == ["account_id", "device_id", "merchant_id", "status"]


def test_one_row_per_current_transaction(spark, odd_dir):
    clean = {r["transaction_id"]: r for r in conform_transactions(spark, odd_dir).collect()}
    state = {r["transaction_id"]: r for r in silver_transactions(spark, odd_dir).collect()}
    assert clean.keys() == state.keys()
    for name, row in state.items():
        assert clean[name]["event_time"] == (brute.instant(row["event_time"]) and brute.instant(row["event_time"]).replace(tzinfo=None))
        for column in ("customer_id", "amount", "status", "channel", "device_id", "city"):
            if column not in clean[name]["repaired"] + clean[name]["unfit"]:
                assert clean[name][column] == row[column]


@pytest.mark.parametrize("number", ["NaN", "Infinity", "-Infinity"])
def test_bodies_with_named_numbers_keep_their_types(spark, number):
    json_body.prepare_session(spark)
    # Made-up body: a number where text belongs, and text that looks like a number.
    text = '{"status": 5, "city": "a \\\\" : NaN, -Infinity", "risk_score": -7, "amount": %s, "customer_id": 3}' % number
    row = bronze.with_typed_columns(spark.createDataFrame([(text.replace("\\\\", "\\"),)], "t string"), "t").first()
    assert (row["status"], row["amount"], row["customer_id"], row["risk_score"]) == (None, None, 3, -7)
    assert row["city"] == 'a " : NaN, -Infinity'


def test_relayed_text_is_escaped(spark):
    texts = ["", "plain", 'a"b\\c/', "\b\f\n\r\t\x01\x7f", "Łódź \U0001f600", "x\n"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", json_text.quoted(F.col("t")).alias("q")).collect()
    assert {r["t"]: r["q"] for r in got} == {t: json.dumps(t) for t in texts}
