"""Report jobs over the landed transactions of a topic capture: each takes (spark, folder) and returns a plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paystream.operators import reports
from paystream.plans.common import dimension, landed, messages, work_dir
from paystream.sources import raw_store


def hourly_transaction_totals(spark: SparkSession, root: str) -> DataFrame:
    """After landing the topic: records, frauds and total amount per hour partition."""
    return reports.hourly_totals(landed(spark, root))


def merchant_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    return reports.merchant_daily_totals(landed(spark, root))


def customer_daily_spend(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_daily_spend(landed(spark, root))


def top_merchants_by_amount(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_merchants_by_amount(landed(spark, root))


def fraud_rate_by_channel_type(spark: SparkSession, root: str) -> DataFrame:
    return reports.fraud_rate_by_channel_type(landed(spark, root))


def fraud_by_ip_country(spark: SparkSession, root: str) -> DataFrame:
    return reports.fraud_by_ip_country(landed(spark, root))


def device_sharing(spark: SparkSession, root: str) -> DataFrame:
    return reports.device_sharing(landed(spark, root))


def customer_velocity(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_velocity(landed(spark, root, ["event_time", "customer_id"]))


def amount_outliers(spark: SparkSession, root: str) -> DataFrame:
    return reports.amount_outliers(landed(spark, root))


def dormant_accounts(spark: SparkSession, root: str) -> DataFrame:
    return reports.dormant_accounts(landed(spark, root), dimension(spark, root, "accounts"))


def customer_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_activity_summary(landed(spark, root))


def risk_score_histogram(spark: SparkSession, root: str) -> DataFrame:
    return reports.risk_score_histogram(landed(spark, root))


def orphan_summary_daily(spark: SparkSession, root: str) -> DataFrame:
    return reports.orphan_summary_daily(
        landed(spark, root),
        dimension(spark, root, "customers"),
        dimension(spark, root, "accounts"),
        dimension(spark, root, "merchants"),
    )


def merchant_fraud_concentration(spark: SparkSession, root: str) -> DataFrame:
    return reports.merchant_fraud_concentration(landed(spark, root))


def enriched_transactions(spark: SparkSession, root: str) -> DataFrame:
    return reports.enriched_transactions(
        landed(spark, root),
        dimension(spark, root, "customers"),
        dimension(spark, root, "accounts"),
        dimension(spark, root, "merchants"),
    )


def bronze_log(spark: SparkSession, root: str) -> DataFrame:
    """Append every distinct message to a log table, with its position, hour, record id and reject reason."""
    store = work_dir(spark, "log")
    raw_store.append_log(spark, messages(spark, root), store)
    return raw_store.read_log(spark, store)


def bronze_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Write the messages that cannot land to the quarantine, with reason and original bytes."""
    store = work_dir(spark, "log")
    raw_store.quarantine(spark, store, raw_store.append_log(spark, messages(spark, root), store))
    return raw_store.read_rejects(spark, store)


def merchant_hourly_velocity(spark: SparkSession, root: str) -> DataFrame:
    return reports.merchant_hourly_velocity(landed(spark, root))


def account_owner_drift(spark: SparkSession, root: str) -> DataFrame:
    return reports.account_owner_drift(landed(spark, root), dimension(spark, root, "accounts"))
