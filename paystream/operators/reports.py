"""Reports over landed transactions: the hour-partitioned snapshot with its typed event columns.

Every function takes the landed DataFrame (see ``bronze.landed_transactions``) and, where needed, dimension
DataFrames, and returns a declarative plan. Aggregations combine map-side before their shuffle, so a hot merchant
or customer adds rows to one partial aggregate rather than to one task. Joins to dimensions are plain equi-joins:
adaptive execution broadcasts a dimension only when its measured size is under the broadcast threshold and falls
back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystream.functions import hours
from paystream.schemas import HOUR_COLUMNS, TOTAL_TYPE


def _zero_total(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(TOTAL_TYPE)


def _completed_amount() -> Column:
    return _zero_total(F.when(F.col("status") == "completed", F.col("amount")))


def _count_fraud() -> Column:
    return F.count_if(F.col("is_fraud") == 1)


def partition_date() -> Column:
    """The calendar day of an hour partition, as written in the event's clock."""
    return F.make_date(F.col("year").cast("int"), F.col("month").cast("int"), F.col("day").cast("int"))


def partition_hour_start() -> Column:
    """Start of an hour partition as a wall-clock timestamp."""
    return F.make_timestamp_ntz(
        F.col("year").cast("int"), F.col("month").cast("int"), F.col("day").cast("int"),
        F.col("hour").cast("int"), F.lit(0), F.lit(0),
    )


def hourly_totals(snapshot_typed: DataFrame) -> DataFrame:
    """Records, frauds and total amount per hour partition of the snapshot."""
    return snapshot_typed.groupBy(*HOUR_COLUMNS).agg(
        F.count(F.lit(1)).alias("records"),
        _count_fraud().alias("frauds"),
        _zero_total(F.col("amount")).alias("amount"),
    )


def merchant_daily_totals(landed: DataFrame) -> DataFrame:
    """Per merchant and day: transactions, completed amount, frauds and distinct customers."""
    return (
        landed.withColumn("date", partition_date())
        .groupBy("merchant_id", "date")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            _completed_amount().alias("completed_amount"),
            _count_fraud().alias("frauds"),
            F.count_distinct("customer_id").alias("distinct_customers"),
        )
    )


def customer_daily_spend(landed: DataFrame) -> DataFrame:
    """Per customer and day: transactions, completed spend and the largest single amount."""
    return (
        landed.where(F.col("customer_id").isNotNull())
        .withColumn("date", partition_date())
        .groupBy("customer_id", "date")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            _completed_amount().alias("completed_amount"),
            F.max("amount").alias("max_amount"),
        )
    )


def top_merchants_by_amount(landed: DataFrame, top: int = 10) -> DataFrame:
    """For each day, the merchants with the largest completed amount, ranked; ties go to the smaller id."""
    per_day = (
        landed.where(F.col("merchant_id").isNotNull())
        .withColumn("date", partition_date())
        .groupBy("date", "merchant_id")
        .agg(_completed_amount().alias("completed_amount"))
    )
    order = Window.partitionBy("date").orderBy(F.col("completed_amount").desc(), F.col("merchant_id"))
    return (
        per_day.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select("date", "rank", "merchant_id", "completed_amount")
    )


def fraud_rate_by_channel_type(landed: DataFrame) -> DataFrame:
    """Fraud counts and rates per channel and transaction type, as written."""
    return (
        landed.groupBy("channel", "transaction_type")
        .agg(F.count(F.lit(1)).alias("transactions"), _count_fraud().alias("frauds"))
        .withColumn("fraud_rate", F.col("frauds") / F.col("transactions"))
    )


def fraud_by_ip_country(landed: DataFrame) -> DataFrame:
    """Per ip country: transactions, frauds, fraud amount and fraud rate."""
    return (
        landed.groupBy("ip_country")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            _count_fraud().alias("frauds"),
            _zero_total(F.when(F.col("is_fraud") == 1, F.col("amount"))).alias("fraud_amount"),
        )
        .withColumn("fraud_rate", F.col("frauds") / F.col("transactions"))
    )


def device_sharing(landed: DataFrame, min_customers: int = 3) -> DataFrame:
    """Devices used by at least ``min_customers`` distinct customers."""
    return (
        landed.where(F.col("device_id").isNotNull())
        .groupBy("device_id")
        .agg(
            F.count_distinct("customer_id").alias("customers"),
            F.count(F.lit(1)).alias("transactions"),
            _count_fraud().alias("frauds"),
        )
        .where(F.col("customers") >= min_customers)
    )


def customer_velocity(landed: DataFrame, span_minutes: int = 10) -> DataFrame:
    """Each customer's largest number of transactions within any span of ``span_minutes`` minutes.

    Time is cut into buckets one span wide. Each record is counted against the records of its own bucket and of
    the next one, which hold every record that can fall in [t, t + span); so each window runs over at most two
    buckets of one customer, and a customer with a huge history is spread over many small tasks. A range frame
    over the ordered instants counts, for each record, the records in [t, t + span).
    """
    span = span_minutes * 60 * 1_000_000
    timed = (
        landed.where(F.col("customer_id").isNotNull() & ~F.col("time_fallback"))
        .select("customer_id", F.unix_micros(hours.written_instant(F.col("event_time"))).alias("_t"))
        .withColumn("_home", F.floor(F.col("_t") / span))
    )
    # Every record appears in its own bucket (as an anchor) and in the previous bucket (as a neighbour only).
    places = F.array(F.struct(F.lit(True).alias("_anchor"), F.col("_home").alias("_b")), F.struct(F.lit(False).alias("_anchor"), (F.col("_home") - 1).alias("_b")))
    spread = timed.select("customer_id", "_t", F.inline(places))
    frame = Window.partitionBy("customer_id", "_b").orderBy("_t").rangeBetween(0, span - 1)
    return (
        spread.withColumn("_n", F.count(F.lit(1)).over(frame))
        .where(F.col("_anchor"))
        .groupBy("customer_id")
        .agg(F.max("_n").alias("max_in_10_minutes"))
    )


def amount_outliers(landed: DataFrame, min_records: int = 5, threshold: float = 3.0) -> DataFrame:
    """Records whose amount lies more than ``threshold`` sample standard deviations above the customer's mean.

    The per-customer statistics are an aggregation (combined map-side), joined back to the records; adaptive
    execution splits a skewed customer's partition of that join.
    """
    amount = F.col("amount").cast("double")
    rows = landed.where(F.col("customer_id").isNotNull() & F.col("amount").isNotNull())
    stats = (
        rows.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.avg(amount).alias("mean_amount"),
            F.stddev_samp(amount).alias("stddev_amount"),
        )
        .where((F.col("_n") >= min_records) & (F.col("stddev_amount") > 0))
    )
    scored = rows.join(stats, "customer_id").withColumn(
        "z", (amount - F.col("mean_amount")) / F.col("stddev_amount")
    )
    return scored.where(F.col("z") > threshold).select(
        *HOUR_COLUMNS, "record_id", "customer_id", "amount", "mean_amount", "stddev_amount", "z"
    )


def dormant_accounts(landed: DataFrame, accounts: DataFrame) -> DataFrame:
    """Active accounts that no landed transaction names."""
    used = landed.where(F.col("account_id").isNotNull()).select(F.col("account_id").cast("bigint").alias("account_id"))
    return (
        accounts.where(F.col("status") == "active")
        .join(used, "account_id", "left_anti")
        .select("account_id", "customer_id", "opened_at")
    )


def customer_activity_summary(landed: DataFrame) -> DataFrame:
    """Per customer: transactions, first and last hour seen, completed spend, frauds and distinct merchants."""
    return (
        landed.where(F.col("customer_id").isNotNull())
        .withColumn("_hour", partition_hour_start())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.min("_hour").alias("first_hour"),
            F.max("_hour").alias("last_hour"),
            _completed_amount().alias("completed_amount"),
            _count_fraud().alias("frauds"),
            F.count_distinct("merchant_id").alias("distinct_merchants"),
        )
    )


def risk_score_histogram(landed: DataFrame, width: int = 10) -> DataFrame:
    """Count of records per fraud label and risk-score bucket of ``width``."""
    return (
        landed.where(F.col("is_fraud").isin(0, 1) & F.col("risk_score").isNotNull())
        .withColumn("bucket_start", (F.floor(F.col("risk_score") / width) * width).cast("int"))
        .groupBy("is_fraud", "bucket_start")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def _with_known(landed: DataFrame, dim: DataFrame, key: str, flag: str) -> DataFrame:
    keys = dim.select(F.col(key).cast("bigint").alias("_k")).withColumn(flag, F.lit(True))
    return landed.join(keys, F.col(key).cast("bigint") == F.col("_k"), "left").drop("_k")


def orphan_summary_daily(landed: DataFrame, customers: DataFrame, accounts: DataFrame, merchants: DataFrame) -> DataFrame:
    """Per day: records, records naming unknown customers, accounts or merchants, and records missing an id."""
    flagged = _with_known(landed, customers, "customer_id", "_c")
    flagged = _with_known(flagged, accounts, "account_id", "_a")
    flagged = _with_known(flagged, merchants, "merchant_id", "_m")

    def unknown(key: str, flag: str) -> Column:
        return F.count_if(F.col(key).isNotNull() & F.col(flag).isNull())

    return (
        flagged.withColumn("date", partition_date())
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("records"),
            unknown("customer_id", "_c").alias("unknown_customer"),
            unknown("account_id", "_a").alias("unknown_account"),
            unknown("merchant_id", "_m").alias("unknown_merchant"),
            F.count_if(
                F.col("customer_id").isNull() | F.col("account_id").isNull() | F.col("merchant_id").isNull()
            ).alias("missing_ids"),
        )
    )


def merchant_fraud_concentration(landed: DataFrame, top: int = 20) -> DataFrame:
    """The merchants with the most frauds, with their fraud share; a top-k taken per partition, then merged."""
    per_merchant = (
        landed.where(F.col("merchant_id").isNotNull())
        .groupBy("merchant_id")
        .agg(_count_fraud().alias("frauds"), F.count(F.lit(1)).alias("transactions"))
        .withColumn("fraud_share", F.col("frauds") / F.col("transactions"))
    )
    order = [F.col("frauds").desc(), F.col("transactions").desc(), F.col("merchant_id")]
    best = per_merchant.orderBy(*order).limit(top)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select(
        "rank", "merchant_id", "frauds", "transactions", "fraud_share"
    )


def enriched_transactions(
    landed: DataFrame, customers: DataFrame, accounts: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Landed records widened with the attributes of the customer, account and merchant they name."""
    c = customers.select(
        F.col("customer_id").alias("_c"), F.col("customer_segment"), F.col("city").alias("customer_city")
    )
    a = accounts.select(
        F.col("account_id").alias("_a"),
        F.col("account_type"),
        F.col("status").alias("account_status"),
        F.col("currency").alias("account_currency"),
    )
    m = merchants.select(
        F.col("merchant_id").alias("_m"),
        F.col("merchant_name"),
        F.col("merchant_category").alias("merchant_category_stored"),
    )
    out = (
        landed.join(c, F.col("customer_id").cast("bigint") == F.col("_c"), "left")
        .join(a, F.col("account_id").cast("bigint") == F.col("_a"), "left")
        .join(m, F.col("merchant_id").cast("bigint") == F.col("_m"), "left")
    )
    return out.select(
        *HOUR_COLUMNS, "record_id", "amount", "is_fraud",
        "customer_id", "customer_segment", "customer_city",
        "account_id", "account_type", "account_status", "account_currency",
        "merchant_id", "merchant_name", "merchant_category_stored",
    )


def merchant_hourly_velocity(landed: DataFrame) -> DataFrame:
    """Per merchant and hour: transactions and amount beside the merchant's medians, and whether the hour is a burst.

    A burst exceeds three times the usual transactions and three times the usual amount. The medians are taken over
    hourly totals, so a merchant brings one row per hour to its task, however many payments it has.
    """
    hourly = (
        landed.where(F.col("merchant_id").isNotNull())
        .groupBy("merchant_id", *HOUR_COLUMNS)
        .agg(F.count(F.lit(1)).alias("transactions"), _zero_total(F.col("amount")).alias("amount"))
    )
    merchant = Window.partitionBy("merchant_id")
    # A median of amounts has at most three decimals; comparing decimals keeps exact multiples out of the bursts.
    usual_amount = F.col("usual_amount").cast("decimal(19,3)")
    return (
        hourly.withColumn("usual_transactions", F.median("transactions").over(merchant))
        .withColumn("usual_amount", F.median("amount").over(merchant))
        .withColumn(
            "burst", (F.col("transactions") > 3 * F.col("usual_transactions")) & (F.col("amount") > 3 * usual_amount)
        )
    )


def account_owner_drift(landed: DataFrame, accounts: DataFrame) -> DataFrame:
    """Customers other than the stored owner that landed records name for an account, with counts per pair."""
    pairs = (
        landed.where(F.col("customer_id").isNotNull() & F.col("account_id").isNotNull())
        .withColumn("_hour", partition_hour_start())
        .groupBy(F.col("account_id").cast("bigint").alias("account_id"), F.col("customer_id").alias("event_customer_id"))
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.min("_hour").alias("first_hour"),
            F.max("_hour").alias("last_hour"),
        )
    )
    owners = accounts.select(
        F.col("account_id").cast("bigint").alias("account_id"), F.col("customer_id").cast("bigint").alias("stored_customer_id")
    )
    by_owner = F.col("event_customer_id").eqNullSafe(F.col("stored_customer_id"))
    owner_transactions = F.max(F.when(by_owner, F.col("transactions"))).over(Window.partitionBy("account_id"))
    return (
        pairs.join(owners, "account_id")
        .withColumn("owner_transactions", F.coalesce(owner_transactions, F.lit(0).cast("bigint")))
        .where(~by_owner)
        .select(
            "account_id", "event_customer_id", "stored_customer_id", "transactions", "owner_transactions",
            "first_hour", "last_hour",
        )
    )


CUBE_DIMENSIONS = ["day", "merchant_category", "channel"]


def transaction_cube(conformed: DataFrame) -> DataFrame:
    """Counts, spend, frauds and customers of cleaned transactions by day, category and channel, with all subtotals.

    grouped_by names the dimensions that a row is about; the others are NULL there. Transactions are first added up
    per customer and finest group, so the eight groupings work on those sums.
    """
    spent = (F.col("status") == "completed") & (F.col("currency") == "PLN")
    day = F.date_from_unix_date(F.floor(F.unix_micros("event_time") / 86_400_000_000).cast("int"))
    fine = (
        conformed.withColumn("day", day)
        .groupBy(*CUBE_DIMENSIONS, "customer_id")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.sum(F.when(spent, F.col("amount"))).alias("amount"),
            F.count_if(F.col("is_fraud") == 1).alias("frauds"),
        )
    )
    used = [F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE_DIMENSIONS]
    cube = fine.cube(*CUBE_DIMENSIONS).agg(
        F.concat_ws(",", *used).alias("grouped_by"),
        F.sum("transactions").alias("transactions"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(TOTAL_TYPE).alias("completed_amount"),
        F.sum("frauds").alias("frauds"),
        F.count_distinct("customer_id").alias("customers"),
    )
    return cube.where("transactions > 0").select("grouped_by", *CUBE_DIMENSIONS, "transactions", "completed_amount", "frauds", "customers")
