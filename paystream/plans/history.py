"""Jobs on versions over time: transaction change log, customer history and late dimension rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paystream.operators import as_of, history
from paystream.operators.silver import accepted_messages, typed_messages
from paystream.plans import dimensions
from paystream.plans.common import dimension, ensure_checkpoint_dir, landed, messages
from paystream.schemas import HOUR_COLUMNS


def silver_change_log(spark: SparkSession, root: str) -> DataFrame:
    """All versions of each transaction, to audit how the current-state table came about."""
    ensure_checkpoint_dir(spark)
    typed = typed_messages(accepted_messages(messages(spark, root))).drop("key", "value", "raw_json")
    return history.transaction_versions(typed.checkpoint())


def customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Customer attributes over time, from the stored table and all load batches."""
    return history.customer_versions(dimension(spark, root, "customers"), dimension(spark, root, "customer_batches"))


def late_arriving_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Dimension ids that transactions named before they were stored, after loading all batches."""
    store = dimensions.load_all(spark, root)
    stored = dimensions.stored_tables(spark, root)
    loaded = {name: dimensions.loaded_table(spark, store, name) for name in stored}
    return history.late_dimension_rows(landed(spark, root, ["customer_id", "account_id", "merchant_id"]), stored, loaded, dimensions.batch_tables(spark, root))


def customer_at_transaction(spark: SparkSession, root: str) -> DataFrame:
    """Landed transactions with the customer's segment, home and risk score as they stood at that moment."""
    ensure_checkpoint_dir(spark)
    attributes = ["customer_segment", "city", "country", "risk_score"]
    versions = customer_history(spark, root).select("customer_id", "version", "valid_from", *attributes).checkpoint()
    events = landed(spark, root).select(*HOUR_COLUMNS, "record_id", "customer_id", as_of.event_instant().alias("instant")).checkpoint()
    found = as_of.with_version_in_force(events, versions, "customer_id", "instant", "customer_")
    return found.withColumnRenamed("customer_customer_segment", "customer_segment")
