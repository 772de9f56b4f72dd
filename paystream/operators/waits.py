"""Payments that stay pending for too long."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystream.operators.ordering import in_sequence
from paystream.operators.silver import DELIVERY_ORDER

PAYMENT = ["customer_id", "account_id", "amount"]
#: A message as the search for waits needs it; ``reported`` tells that its wait was reported before.
MESSAGE_COLUMNS = ["transaction_id", *DELIVERY_ORDER, "status", *PAYMENT, "reported"]


def wait_messages(typed: DataFrame) -> DataFrame:
    """The messages that may start or end a wait."""
    return typed.where(F.col("transaction_id").isNotNull()).withColumn("reported", F.lit(False)).select(*MESSAGE_COLUMNS)


def pending_waits(messages: DataFrame) -> DataFrame:
    """The message that starts each wait and ``settled_at``, when it ended; NULL while the payment is still pending.

    A wait starts with a message whose status is pending after another status or none, and ends with the next message
    of another status. ``messages`` is read several times, so store it first.
    """
    day = F.floor(F.unix_seconds("timestamp") / 86400)
    flagged = messages.withColumn("pending", F.col("status").eqNullSafe("pending"))
    compared = in_sequence(flagged, ["transaction_id"], day, DELIVERY_ORDER, ["pending"])
    turns = compared.where(F.col("pending") != F.coalesce("previous.pending", F.lit(False))).select(*flagged.columns)
    paired = in_sequence(turns, ["transaction_id"], day, DELIVERY_ORDER, ["timestamp"])
    return paired.where("pending").select(*MESSAGE_COLUMNS, F.col("following.timestamp").alias("settled_at"))


def longer_than(hours: int, clock: int) -> Column:
    """Whether a wait passed the limit; ``clock`` is the present in microseconds since 1970."""
    end = F.coalesce(F.unix_micros("settled_at"), F.lit(clock))
    return end - F.unix_micros("timestamp") > hours * 3_600_000_000
