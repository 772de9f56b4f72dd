"""Landing jobs and their audits: each takes (spark, folder of tables) and returns a plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paystream.operators import audits, bronze
from paystream.plans.common import messages, work_dir
from paystream.sources import raw_store


def land_bronze_batch(spark: SparkSession, root: str) -> DataFrame:
    """Land the whole topic capture into a fresh raw store and read its snapshot back."""
    store = work_dir(spark, "raw-store")
    raw_store.land(spark, messages(spark, root), store)
    return raw_store.read_snapshot(spark, store)


def ingest_summary(spark: SparkSession, root: str) -> DataFrame:
    return audits.ingest_summary(messages(spark, root))


def overwritten_records(spark: SparkSession, root: str) -> DataFrame:
    return audits.overwritten_records(messages(spark, root))


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    return audits.late_arrival_profile(messages(spark, root))


def message_key_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return audits.message_key_mismatch(messages(spark, root))


def offset_runs(spark: SparkSession, root: str) -> DataFrame:
    return audits.offset_runs(messages(spark, root))


def cross_hour_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return audits.cross_hour_duplicates(bronze.landed_snapshot(messages(spark, root)))


def bronze_hour_inventory(spark: SparkSession, root: str) -> DataFrame:
    return audits.bronze_hour_inventory(bronze.landed_snapshot(messages(spark, root)))
