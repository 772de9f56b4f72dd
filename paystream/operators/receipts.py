"""Receipts of published messages: where each went in the target topic, or why it could not be delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.operators.ordering import in_sequence
from paystream.schemas import HOUR_COLUMNS
from paystream.sources import runs

RECORD = [*HOUR_COLUMNS, "record_id"]
TARGET_PARTITIONS = 12
MAX_MESSAGE_BYTES = 1_000_000


def too_long(max_message_bytes: int):
    size = F.coalesce(F.octet_length("key"), F.lit(0)) + F.coalesce(F.octet_length("value"), F.lit(0))
    return F.when(size > max_message_bytes, F.format_string("message of %d bytes exceeds the limit of " + str(max_message_bytes), size))


def deliver(spark: SparkSession, messages: DataFrame, topic: str, max_message_bytes: int = MAX_MESSAGE_BYTES, partitions: int = TARGET_PARTITIONS) -> None:
    """Append to the topic kept at ``topic`` those messages that it lacks and that aren't too long.

    ``messages`` has the columns of RECORD, key and value, and is read twice. Equal keys share a partition, and offsets go
    on after the last one of each. All messages appear at once, so after a stop the next call sends what is missing.
    """
    held = runs.read(spark, topic)
    fit = messages.where(too_long(max_message_bytes).isNull())
    spread = F.xxhash64(F.coalesce("key", F.encode("record_id", "UTF-8")))
    new = fit if held is None else fit.join(held.select(*RECORD), RECORD, "left_anti").select(*fit.columns)
    new = new.withColumns({"partition": F.pmod(spread, F.lit(partitions)).cast("int"), "_order": F.xxhash64(*RECORD)})
    placed = in_sequence(new, ["partition"], F.shiftright("_order", 54), ["_order", *RECORD], ["_order"])
    if held is not None:
        placed = placed.join(held.groupBy("partition").agg((F.max("offset") + 1).alias("_next")), "partition", "left")
    start = F.lit(0) if held is None else F.coalesce("_next", F.lit(0))
    sent = placed.select(*RECORD, "key", "value", "partition", (F.col("place") - 1 + start).cast("long").alias("offset"))
    runs.add(spark, topic, runs.next_run(spark, topic), lambda: sent)


def delivered_messages(spark: SparkSession, messages: DataFrame, topic: str) -> DataFrame:
    """The messages of the topic kept at ``topic``, none for a new one."""
    held = runs.read(spark, topic)
    return messages.limit(0).withColumns({"partition": F.lit(0), "offset": F.lit(0).cast("long")}) if held is None else held


def receipts(messages: DataFrame, topic: DataFrame, max_message_bytes: int = MAX_MESSAGE_BYTES) -> DataFrame:
    """Per message whether the topic holds it, where, and otherwise why not."""
    places = topic.select(*RECORD, F.col("partition").alias("target_partition"), F.col("offset").alias("target_offset"))
    delivered = F.col("target_offset").isNotNull()
    # Told before the join, so that no message is moved for it.
    reasons = messages.select(*RECORD, F.coalesce(too_long(max_message_bytes), F.lit("not sent")).alias("_reason"))
    return reasons.join(places, RECORD, "left").select(
        *RECORD, delivered.alias("delivered"), "target_partition", "target_offset", F.when(~delivered, F.col("_reason")).alias("error")
    )


def totals(found: DataFrame) -> dict[str, int]:
    """How many messages were delivered and how many failed."""
    row = found.agg(F.count_if("delivered").alias("delivered"), F.count_if(~F.col("delivered")).alias("failed")).first()
    return row.asDict()
