"""Typed transactions: accepted messages read into the event columns, and the current state per transaction id.

The current state holds one row per transaction id: the latest delivered version (greatest broker timestamp,
then topic, partition, offset), with how many distinct messages the id received and when it was first seen.
Merging a new batch into a stored state is associative: the state of a union equals the merge of the states, so
a batch is reduced by id before it meets the stored table, and hot ids are combined map-side.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystream.functions import json_body
from paystream.operators import bronze
from paystream.schemas import EVENT_COLUMNS, POSITION

DELIVERY_ORDER = ["timestamp", "topic", "partition", "offset"]
STATE_VALUE_COLUMNS = ["topic", "partition", "offset", "timestamp", *[c for c in EVENT_COLUMNS if c != "transaction_id"]]
STATE_COLUMNS = ["transaction_id", *STATE_VALUE_COLUMNS, "versions", "first_timestamp"]


def accepted_messages(messages: DataFrame, read: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Distinct accepted messages with their broker columns, decoded text (raw_json), hour and record id.

    ``read`` may add columns read from the text before copies are dropped.
    """
    if read is None:
        judged = bronze.classify_messages(bronze.distinct_messages(messages))
    else:
        judged = bronze.classify_messages(messages, keep_body=True)
        # Rejected texts are not searched for fields.
        readable = judged.withColumn("raw_json", F.when(F.col("reject_reason").isNull(), F.col("raw_json")))
        judged = bronze.distinct_messages(read(readable))
    return judged.where(F.col("reject_reason").isNull()).drop("reject_reason")


def typed_messages(accepted: DataFrame) -> DataFrame:
    """Accepted messages with the 18 typed event columns read from their text."""
    return bronze.with_typed_columns(accepted, "raw_json")


def project_transactions(messages: DataFrame, read_first: bool = False) -> DataFrame:
    """One typed row per distinct accepted message, with its position.

    Set ``read_first`` for a job that uses few fields or filters by them: fields are then read before copies are
    dropped, so only those it uses are moved, and its filters don't parse the bodies again.
    """
    typed = accepted_messages(messages, typed_messages) if read_first else typed_messages(accepted_messages(messages))
    return typed.select(*POSITION, *EVENT_COLUMNS)


def _latest_version() -> Column:
    """The values of the latest delivered version. They begin with the delivery order, which so is moved only once."""
    return F.max(F.struct(*DELIVERY_ORDER, *[c for c in STATE_VALUE_COLUMNS if c not in DELIVERY_ORDER]))


def reduce_by_id(typed: DataFrame) -> DataFrame:
    """The state of a set of typed messages: per non-NULL transaction id the latest version, the number of
    messages and the first broker time."""
    return (
        typed.where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(
            _latest_version().alias("_v"),
            F.count(F.lit(1)).alias("versions"),
            F.min("timestamp").alias("first_timestamp"),
        )
        .select("transaction_id", *[f"_v.{c}" for c in STATE_VALUE_COLUMNS], "versions", "first_timestamp")
    )


def merge_reduced(states: DataFrame) -> DataFrame:
    """Merge states over disjoint message sets: latest version wins, versions add, first times take the least."""
    return (
        states.groupBy("transaction_id")
        .agg(_latest_version().alias("_v"), F.sum("versions").alias("versions"), F.min("first_timestamp").alias("first_timestamp"))
        .select("transaction_id", *[f"_v.{c}" for c in STATE_VALUE_COLUMNS], "versions", "first_timestamp")
    )


def status_versions(messages: DataFrame, topic: str = "transactions.raw") -> DataFrame:
    """Record ids of the keyed topic that carried two or more distinct status strings, with the first and last.

    The status list per id is bounded by the distinct status texts that id received.
    """
    staged = (
        accepted_messages(messages.where(F.col("topic") == topic))
        .withColumn("_status", json_body.string_field(json_body.parse_fields(F.col("raw_json")), "status"))
    )
    order = F.when(F.col("_status").isNotNull(), F.struct("timestamp", "partition", "offset"))
    return (
        staged.groupBy("record_id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.array_sort(F.collect_set("_status")).alias("statuses"),
            F.min_by("_status", order).alias("first_status"),
            F.max_by("_status", order).alias("last_status"),
        )
        .where(F.size("statuses") >= 2)
    )


def first_deliveries(accepted: DataFrame) -> DataFrame:
    """Per body transaction id that is a JSON string, its first delivery: least (timestamp, topic, partition,
    offset), with the message text."""
    is_string = json_body.field_type(json_body.parse_fields(F.col("raw_json")), "transaction_id") == "STRING"
    keyed = accepted.where(is_string).withColumn("transaction_id", F.col("record_id"))
    first = F.min_by(
        F.struct("topic", "partition", "offset", "timestamp", "raw_json"),
        F.struct(*[F.col(c) for c in DELIVERY_ORDER]),
    )
    return keyed.groupBy("transaction_id").agg(first.alias("_f")).select("transaction_id", "_f.*")
