import os

import pytest
from pyspark.sql import functions as F

from paystream.operators import dimensions
from paystream.plans import dimensions as jobs
from paystream.schemas import DIMENSIONS
from paystream.sources import runs

import brute_load

BATCHES = {"customers": "customer_batches", "accounts": "account_batches", "merchants": "merchant_batches"}


def _read(spark, folder):
    tables = {n: spark.read.parquet(os.path.join(folder, f"{n}.parquet")) for n in dimensions.TABLE_ORDER}
    batches = {n: spark.read.parquet(os.path.join(folder, f"{BATCHES[n]}.parquet")) for n in dimensions.TABLE_ORDER}
    return tables, batches


def _rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir, odd_dir):
    return odd_dir if request.param == "odd" else os.path.join(data_dir, request.param)


def test_batches_apply_as_one_at_a_time(spark, folder):
    tables, batches = _read(spark, folder)
    result = dimensions.apply_batches(tables, batches)
    want_report, want_added = brute_load.load(
        {n: _rows(t) for n, t in tables.items()}, {n: _rows(b) for n, b in batches.items()}
    )
    got = sorted(_rows(result.report), key=lambda r: r["batch_id"])
    assert got == want_report
    for n in dimensions.TABLE_ORDER:
        key = DIMENSIONS[n][0]
        got_rows = sorted(
            [{k: v for k, v in r.items() if k not in ("batch_id", "batch_row", "batch_time")} for r in _rows(result.added[n])],
            key=lambda r: r[key],
        )
        want_rows = sorted(
            [{k: r[k] for k in [*DIMENSIONS[n][1], "source_batch_id"]} for r in want_added[n]], key=lambda r: r[key]
        )
        assert got_rows == want_rows


def test_cross_batch_reference_settles(spark):
    # Made-up batches: batch 2 names a customer that only batch 1 creates, and batch 1 breaks a length rule,
    # so batch 2 must be rejected too; batch 3 then numbers its customer right after the stored ones.
    cust_cols = "customer_id bigint, first_name string, last_name string, email string, city string, country string, customer_segment string, risk_score int, created_at timestamp_ntz"
    acct_cols = "account_id bigint, customer_id bigint, account_type string, currency string, status string, opened_at timestamp_ntz"
    merch_cols = "merchant_id bigint, merchant_name string, merchant_category string, city string, country string"
    head = "batch_id bigint, batch_row int, batch_time timestamp"
    tables = {
        "customers": spark.createDataFrame([(1, "a", "b", "e", "c", "Poland", "standard", 5, None)], cust_cols),
        "accounts": spark.createDataFrame([], acct_cols),
        "merchants": spark.createDataFrame([], merch_cols),
    }
    batches = {
        "customers": spark.createDataFrame(
            [(1, 1, None, 7, "x" * 101, "b", "e", "c", "Poland", "standard", 5, None),
             (3, 1, None, None, "a", "b", "e", "c", "Poland", "standard", 5, None)],
            f"{head}, {cust_cols}",
        ),
        "accounts": spark.createDataFrame(
            [(2, 1, None, 10, 7, "personal", "PLN", "active", None)], f"{head}, {acct_cols}"
        ),
        "merchants": spark.createDataFrame([], f"{head}, {merch_cols}"),
    }
    report = {r["batch_id"]: r for r in _rows(dimensions.apply_batches(tables, batches).report)}
    assert [report[b]["outcome"] for b in (1, 2, 3)] == ["rejected", "rejected", "applied"]
    added = _rows(dimensions.apply_batches(tables, batches).added["customers"])
    assert [r["customer_id"] for r in added] == [2]


def _stop_each_write(monkeypatch, step):
    """Run ``step`` with a stop after every write, again and again, until it ends; returns the number of stops."""
    write, stops = runs._write, 0

    def write_and_stop(*args):
        write(*args)
        raise InterruptedError("stopped for the test")

    with monkeypatch.context() as patch:
        patch.setattr(runs, "_write", write_and_stop)
        while True:
            try:
                step()
                return stops
            except InterruptedError:
                stops += 1


def test_loads_stopped_after_each_write_end_the_same(spark, sf0001, scratch_dir, monkeypatch):
    stored, batches = jobs.stored_tables(spark, sf0001), jobs.batch_tables(spark, sf0001)
    # One stored merchant has an over-long text, for which an initial load is refused.
    stored["merchants"] = stored["merchants"].withColumn("merchant_name", F.left("merchant_name", F.lit(50)))
    target = f"{scratch_dir}/store"
    assert _stop_each_write(monkeypatch, lambda: jobs.initial_load(spark, stored, target)) == 1
    assert {n: jobs.loaded_table(spark, target, n).count() for n in stored} == {n: t.count() for n, t in stored.items()}
    assert _stop_each_write(monkeypatch, lambda: jobs.load_batches(spark, batches, target)) == 1

    clean = dimensions.apply_batches(stored, batches)
    by_batch = lambda rows: sorted(rows, key=lambda r: r["batch_id"])
    assert by_batch(_rows(jobs.load_report(spark, target))) == by_batch(_rows(clean.report))
    for n in dimensions.TABLE_ORDER:
        assert jobs.loaded_table(spark, target, n).count() == stored[n].count() + clean.added[n].count()
