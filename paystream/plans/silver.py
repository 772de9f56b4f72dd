"""Typed-transaction jobs: projection of accepted messages, the current state per transaction id, status history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.operators import conform, reports, sampling, silver
from paystream.plans.common import messages, work_dir
from paystream.sources import raw_store
from paystream.streaming import landing


def project_transactions(spark: SparkSession, root: str) -> DataFrame:
    return silver.project_transactions(messages(spark, root))


def update_current_state(spark: SparkSession, new_messages: DataFrame, store: str) -> DataFrame:
    """Append messages to the log under ``store``, merge those new to it into the current-state table beside it, and
    read that table. Messages that are already in the log change nothing."""
    run = raw_store.append_log(spark, new_messages, store)
    landing.follow_log(spark, store, store, "silver", run)
    return landing.table(spark, store, "silver")


def silver_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The current state per transaction id after upserting the whole topic capture."""
    store = work_dir(spark, "silver-store")
    return update_current_state(spark, messages(spark, root), store).select(*silver.STATE_COLUMNS)


def status_versions(spark: SparkSession, root: str) -> DataFrame:
    return silver.status_versions(messages(spark, root))


def conform_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The current version of each transaction with mended values and a report of what could not be mended."""
    return conform.conform(conform.latest_bodies(silver.accepted_messages(messages(spark, root))))


def audit_sample(spark: SparkSession, root: str) -> DataFrame:
    """A thousand current transactions for an audit, larger amounts with greater chance."""
    return sampling.audit_sample(silver_transactions(spark, root))


def gold_transaction_cube(spark: SparkSession, root: str) -> DataFrame:
    """Write the reporting table of cleaned transactions with all its subtotals, and read it back."""
    table = f"{work_dir(spark, 'gold')}/transaction_cube"
    reports.transaction_cube(conform_transactions(spark, root)).write.partitionBy("grouped_by").parquet(table)
    columns = ["grouped_by", *reports.CUBE_DIMENSIONS, "transactions", "completed_amount", "frauds", "customers"]
    return spark.read.parquet(table).select(F.coalesce("grouped_by", F.lit("")).alias("grouped_by"), *columns[1:])
