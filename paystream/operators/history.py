"""Versions over time: the change log of transactions, customer attributes with their periods, and dimension rows
that were stored only after transactions had named them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystream.operators.ordering import ROWS_PER_BUCKET, in_sequence
from paystream.operators.silver import DELIVERY_ORDER
from paystream.schemas import CUSTOMER_COLUMNS, DIMENSIONS, EVENT_COLUMNS


def _differing(columns: list[str]) -> Column:
    """Names of the columns whose value differs from the previous row's; two NULLs agree."""
    changed = [F.when(~F.col(c).eqNullSafe(F.col(f"previous.{c}")), F.lit(c)) for c in columns]
    return F.filter(F.array(*changed), lambda name: name.isNotNull())


def transaction_versions(typed: DataFrame) -> DataFrame:
    """Every delivered version of each transaction id in delivery order, when it was replaced, and what it changed.

    ``typed`` holds one row per message and is read twice, so store it first. ``changed_columns`` is NULL for the
    first version and empty for a retry.
    """
    named = typed.where(F.col("transaction_id").isNotNull()).select(*DELIVERY_ORDER, *EVENT_COLUMNS)
    day = F.floor(F.unix_seconds("timestamp") / 86400)
    ordered = in_sequence(named, ["transaction_id"], day, DELIVERY_ORDER, ["timestamp", *EVENT_COLUMNS])
    return ordered.select(
        "transaction_id",
        F.col("place").alias("version"),
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.col("following.timestamp").alias("replaced_at"),
        *[c for c in EVENT_COLUMNS if c != "transaction_id"],
        F.when(F.col("previous").isNotNull(), _differing(EVENT_COLUMNS)).alias("changed_columns"),
    )


def customer_versions(customers: DataFrame, batches: DataFrame) -> DataFrame:
    """Per customer, each distinct run of attribute values with the period it held: the stored row first, then the
    rows of load batches in order, whether or not a load would accept them."""
    attributes = [c for c in CUSTOMER_COLUMNS if c != "customer_id"]
    stored = customers.select(
        *CUSTOMER_COLUMNS,
        F.lit(0).alias("_delivered"),
        F.lit(None).cast("bigint").alias("batch_id"),
        F.lit(None).cast("bigint").alias("batch_row"),
        F.lit(None).cast("timestamp").alias("batch_time"),
    )
    delivered = batches.where(F.col("customer_id").isNotNull()).dropDuplicates(["batch_id", "batch_row"])
    states = stored.unionByName(delivered.withColumn("_delivered", F.lit(1)))
    bucket = F.struct("_delivered", "batch_id", F.floor(F.col("batch_row") / ROWS_PER_BUCKET).alias("part"))
    order = ["_delivered", "batch_id", "batch_row"]

    compared = in_sequence(states, ["customer_id"], bucket, order, attributes)
    starts = compared.where(F.col("previous").isNull() | (F.size(_differing(attributes)) > 0))
    versions = in_sequence(starts.select(*states.columns), ["customer_id"], bucket, order, ["batch_time"])
    return versions.select(
        F.col("customer_id").cast("bigint").alias("customer_id"),
        F.col("place").alias("version"),
        *attributes,
        F.col("batch_id").alias("source_batch_id"),
        F.col("batch_time").alias("valid_from"),
        F.col("following.batch_time").alias("valid_to"),
    )


def late_dimension_rows(
    landed: DataFrame, stored: dict[str, DataFrame], loaded: dict[str, DataFrame], batches: dict[str, DataFrame]
) -> DataFrame:
    """Ids that landed records name and the stored tables lack: how many records name them, which load batch brought
    them, and how many of those records had arrived before it.

    ``loaded`` holds the tables after all loads with the batch that supplied each row, ``batches`` the load batches.
    """
    keys = {name: DIMENSIONS[name][0] for name in stored}
    named = landed.select(
        "timestamp",
        F.explode(F.array(*[F.struct(F.lit(n).alias("table_name"), F.col(k).cast("bigint").alias("key_value")) for n, k in keys.items()])).alias("_id"),
    ).select("timestamp", "_id.*")
    known = supplied = None
    for name, key in keys.items():
        this = [F.lit(name).alias("table_name"), F.col(key).cast("bigint").alias("key_value")]
        times = batches[name].groupBy(F.col("batch_id").alias("source_batch_id")).agg(F.min("batch_time").alias("arrived_at"))
        added = loaded[name].where(F.col("source_batch_id").isNotNull()).select(*this, "source_batch_id").join(times, "source_batch_id", "left")
        ids = stored[name].select(*this)
        known = ids if known is None else known.union(ids)
        supplied = added if supplied is None else supplied.union(added)
    missing = named.where(F.col("key_value").isNotNull()).join(known, ["table_name", "key_value"], "left_anti")
    return (
        missing.join(supplied, ["table_name", "key_value"], "left")
        .groupBy("table_name", "key_value", "source_batch_id", "arrived_at")
        .agg(F.count(F.lit(1)).alias("records"), F.count_if(F.col("timestamp") < F.col("arrived_at")).alias("records_to_reprocess"))
        .select("table_name", "key_value", "records", "source_batch_id", "arrived_at", "records_to_reprocess")
    )
