import os

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from paystream.plans.dimensions import load_declared
from paystream.sources import dimension_tables, runs


def test_create_read_and_append(spark, sf0001):
    dimension_tables.create_dimension_tables(spark, "paystream_test")
    dimension_tables.create_dimension_tables(spark, "paystream_test")
    merchants = spark.read.parquet(os.path.join(sf0001, "merchants.parquet"))
    fitting = merchants.where(F.coalesce(F.char_length("merchant_name") <= 255, F.lit(True)))
    dimension_tables.write_dimension(fitting, "paystream_test.merchants")
    got = dimension_tables.read_dimension(spark, "paystream_test.merchants", ["merchant_id"])
    assert got.columns == ["merchant_id"]
    assert got.count() == fitting.count()


def test_declared_length_is_enforced_on_insert(spark):
    dimension_tables.create_dimension_tables(spark, "paystream_test")
    too_long = spark.createDataFrame([(1, "x" * 300, "fuel", "c", "Poland")], "merchant_id bigint, merchant_name string, merchant_category string, city string, country string")
    with pytest.raises(SparkRuntimeException):
        dimension_tables.write_dimension(too_long, "paystream_test.merchants")


def test_fit_rows_load_and_others_are_set_aside(spark, scratch_dir):
    # Made-up rows: customer 2 has an overlong name, so its account can't load either; account 12 has no owner.
    stamp = "cast(null as timestamp_ntz)"
    customers = spark.sql(
        "select * from values (1L, 'Ada'), (2L, repeat('x', 101)), (3000000000L, 'Bo') as t(customer_id, first_name)"
    ).selectExpr("customer_id", "first_name", *[f"cast(null as string) as {c}" for c in ("last_name", "email", "city", "country", "customer_segment")], "7 as risk_score", f"{stamp} as created_at")
    accounts = spark.sql("select * from values (10L, 1L), (11L, 2L), (12L, null) as t(account_id, customer_id)").selectExpr(
        "*", "'savings' as account_type", "repeat('P', account_id - 1) as currency", "'active' as status", f"{stamp} as opened_at"
    )
    merchants = spark.sql("select 5L as merchant_id, 'Kiosk' as merchant_name, 'fuel' as merchant_category, 'c' as city, 'Poland' as country")
    sources = {"customers": customers, "accounts": accounts, "merchants": merchants}
    want = {
        ("customers", 1): [], ("customers", 2): ["first_name"], ("customers", 3000000000): ["customer_id"], ("accounts", 10): [],
        ("accounts", 11): ["customer_id"], ("accounts", 12): ["currency"], ("merchants", 5): [],
    }
    for _ in range(2):
        report = load_declared(spark, sources, "paystream_declared", scratch_dir).collect()
        assert {(r["table_name"], r["key_value"]): r["unfit_columns"] for r in report} == want
        assert all(r["loaded"] == (not r["unfit_columns"]) for r in report)
        assert [r[0] for r in spark.table("paystream_declared.accounts").select("account_id").collect()] == [10]
        assert runs.read(spark, f"{scratch_dir}/customers").count() == 2


def test_second_load_sets_a_row_without_key_aside_only_once(spark, scratch_dir):
    columns = "merchant_id long, merchant_name string, merchant_category string, city string, country string"
    merchants = spark.createDataFrame([(None, "Kiosk", "fuel", "c", "Poland")], columns)
    dimension_tables.create_dimension_tables(spark, "paystream_no_key")
    empty = {n: spark.table(f"paystream_no_key.{n}") for n in ("customers", "accounts")}
    for _ in range(2):
        load_declared(spark, empty | {"merchants": merchants}, "paystream_no_key", scratch_dir)
        assert runs.read(spark, f"{scratch_dir}/merchants").count() == 1
