"""What was known just before a transaction: inputs for fraud models that never look ahead, and places where later
fraud victims had paid."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystream.functions import hours
from paystream.schemas import HOUR_COLUMNS, TOTAL_TYPE

HOUR = 3600 * 1_000_000
DAY = 24 * HOUR


#: Event columns that ``timed_records`` reads.
RECORD_FIELDS = ["event_time", "customer_id", "merchant_id", "amount", "is_fraud", "device_id"]


def timed_records(landed: DataFrame) -> DataFrame:
    """Landed records that carry a usable event time, with ``t``, its instant in microseconds."""
    # A record without the fallback hour has an instant. A filter on the instant itself would parse each body twice.
    return landed.where(~F.col("time_fallback")).select(
        *HOUR_COLUMNS, "record_id", "is_fraud", "customer_id", "device_id", "merchant_id", "amount",
        F.unix_micros(hours.written_instant(F.col("event_time"))).alias("t"),
    )


def with_recent(records: DataFrame, key: str, span: int, name: str, value: Column) -> DataFrame:
    """Adds an aggregate over the key's records that are earlier by at most ``span`` microseconds.

    Time is cut into buckets one span wide. Each record is also shown to the next bucket, so a window holds two
    buckets of one key at most, however many records the key has.
    """
    own = records.withColumn("_bucket", F.expr(f"t div {span}")).withColumn("_own", F.lit(True))
    shown = own.where(F.col(key).isNotNull()).select(
        key, "t", *({"amount"} - {key}), (F.col("_bucket") + 1).alias("_bucket"), F.lit(False).alias("_own")
    )
    recent = Window.partitionBy(key, "_bucket").orderBy("t").rangeBetween(-span, -1)
    both = own.unionByName(shown, allowMissingColumns=True)
    return both.withColumn(name, value.over(recent)).where("_own").drop("_own", "_bucket")


def with_past(records: DataFrame, key: str, name: str, value: Column, total: Callable, join: Callable) -> DataFrame:
    """Adds ``total`` of ``value`` over all earlier records of the key.

    Each day is summed up on its own; ``join`` puts a day's part and the result of all days before it together.
    """
    cut = records.withColumn("_day", F.expr(f"t div {DAY}")).withColumn("_value", value)
    earlier = Window.partitionBy(key, "_day").orderBy("t").rangeBetween(Window.unboundedPreceding, -1)
    days_before = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = cut.where(F.col(key).isNotNull()).groupBy(key, "_day").agg(total("_value").alias("_total"))
    days = days.select(key, "_day", total("_total").over(days_before).alias("_past"))
    today = cut.withColumn("_today", total("_value").over(earlier))
    return today.join(days, [key, "_day"], "left").withColumn(name, join(F.col("_today"), F.col("_past"))).drop(
        "_day", "_value", "_today", "_past"
    )


def fraud_features(records: DataFrame) -> DataFrame:
    """Per timed record, its customer's, device's and merchant's history strictly before its instant.

    ``records`` come from ``timed_records`` and are read several times, so store them first. A feature is NULL where
    an id that it rests on is.
    """
    identity = F.struct("t", *HOUR_COLUMNS, "record_id")
    known = F.col("customer_id").isNotNull() & F.col("device_id").isNotNull()
    first_use = records.where(known).groupBy("customer_id", "device_id").agg(F.min(identity).alias("_first"))

    out = records.join(first_use, ["customer_id", "device_id"], "left")
    out = with_recent(out, "customer_id", HOUR, "customer_transactions_1h", F.count(F.lit(1)))
    out = with_recent(out, "customer_id", DAY, "customer_amount_24h", F.sum("amount"))
    out = with_recent(out, "merchant_id", HOUR, "merchant_transactions_1h", F.count(F.lit(1)))
    out = with_past(out, "customer_id", "_latest", F.col("t"), F.max, F.greatest)
    is_first = F.coalesce(identity == F.col("_first"), F.lit(False)).cast("bigint")
    out = with_past(
        out, "device_id", "device_customers", is_first, F.sum,
        lambda today, past: F.coalesce(today, F.lit(0)) + F.coalesce(past, F.lit(0)),
    )

    def given(key: str, value: Column) -> Column:
        return F.when(F.col(key).isNotNull(), value)

    return out.select(
        *HOUR_COLUMNS,
        "record_id",
        "is_fraud",
        given("customer_id", F.col("customer_transactions_1h")).alias("customer_transactions_1h"),
        given("customer_id", F.coalesce("customer_amount_24h", F.lit(0))).cast(TOTAL_TYPE).alias("customer_amount_24h"),
        given("customer_id", F.expr("(t - _latest) div 1000000")).alias("seconds_since_previous"),
        F.when(known, F.col("t") == F.col("_first.t")).alias("new_device"),
        given("device_id", F.col("device_customers")).alias("device_customers"),
        given("merchant_id", F.col("merchant_transactions_1h")).alias("merchant_transactions_1h"),
    )


def customer_visits(records: DataFrame) -> DataFrame:
    """Per customer and merchant the first visit that counts, and whether the customer is a victim of fraud.

    A victim's records count only before its first fraud; all records of other customers count.
    """
    visits = (
        records.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "merchant_id")
        .agg(F.min("t").alias("first_visit"), F.min(F.when(F.col("is_fraud") == 1, F.col("t"))).alias("_fraud"))
    )
    first_fraud = visits.groupBy("customer_id").agg(F.min("_fraud").alias("first_fraud"))
    return (
        visits.join(first_fraud, "customer_id")
        .where(F.col("first_fraud").isNull() | (F.col("first_visit") < F.col("first_fraud")))
        .select("customer_id", "merchant_id", F.col("first_fraud").isNotNull().alias("victim"))
    )


def common_points_of_purchase(visits: DataFrame) -> DataFrame:
    """Per merchant, the share of its customers who later fell victim to fraud, against the share among all.

    ``visits`` come from ``customer_visits`` and are read twice, so store them first.
    """
    everyone = visits.select("customer_id", "victim").distinct()
    expected = everyone.agg(F.avg(F.col("victim").cast("double")).alias("expected_share"))
    share = F.col("victims") / F.col("customers")
    return (
        visits.where(F.col("merchant_id").isNotNull())
        .groupBy("merchant_id")
        .agg(F.count(F.lit(1)).alias("customers"), F.count_if("victim").alias("victims"))
        .crossJoin(expected)
        .select(
            "merchant_id", "customers", "victims", share.alias("victim_share"), "expected_share",
            F.when(F.col("expected_share") > 0, share / F.col("expected_share")).alias("lift"),
        )
    )
