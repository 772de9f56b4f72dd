"""Schemas, keys and the value rules that a valid payment event or dimension row follows."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Columns a message broker delivers for one record.
MESSAGE_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
    ]
)

POSITION = ["topic", "partition", "offset"]
HOUR_COLUMNS = ["year", "month", "day", "hour"]

# The landing log: one row per distinct message with its hour, record id and reject reason.
LOG_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("record_id", StringType()),
        StructField("year", StringType()),
        StructField("month", StringType()),
        StructField("day", StringType()),
        StructField("hour", StringType()),
        StructField("time_fallback", BooleanType()),
        StructField("reject_reason", StringType()),
        StructField("raw_json", StringType()),
    ]
)

AMOUNT_TYPE = DecimalType(12, 2)
TOTAL_TYPE = DecimalType(18, 2)

# Typed fields of a transaction event, in the producer's wire order, with their Spark types.
EVENT_FIELDS = [
    ("event_time", "string"),
    ("transaction_id", "string"),
    ("customer_id", "int"),
    ("account_id", "int"),
    ("merchant_id", "int"),
    ("merchant_category", "string"),
    ("transaction_type", "string"),
    ("channel", "string"),
    ("amount", "decimal(12,2)"),
    ("currency", "string"),
    ("status", "string"),
    ("is_fraud", "int"),
    ("risk_score", "int"),
    ("device_id", "string"),
    ("ip_country", "string"),
    ("city", "string"),
    ("source_system", "string"),
    ("event_id", "string"),
]
EVENT_COLUMNS = [name for name, _ in EVENT_FIELDS]

# Fields of the short event shape sent to the event hub, in its wire order.
HUB_FIELDS = [
    "event_id",
    "event_time",
    "source_system",
    "transaction_id",
    "customer_id",
    "account_id",
    "merchant_id",
    "transaction_type",
    "channel",
    "amount",
    "currency",
    "status",
    "is_fraud",
    "risk_score",
]

# Value lists of a valid transaction event.
MERCHANT_CATEGORIES = [
    "grocery",
    "fuel",
    "electronics",
    "restaurant",
    "travel",
    "online",
    "atm",
    "subscription",
    "entertainment",
    "healthcare",
    "insurance",
    "gaming",
    "education",
]
TRANSACTION_TYPES = ["card_payment", "blik", "bank_transfer", "atm_withdrawal", "online_payment"]
CHANNELS = ["mobile", "web", "pos", "atm"]
STATUSES = ["completed", "pending", "rejected"]
IP_COUNTRIES = ["PL", "DE", "CZ", "NL", "UA", "US"]
CURRENCY = "PLN"

# Amount and risk-score bands, inclusive, by fraud label.
FRAUD_AMOUNT = (2000, 25000)
NORMAL_AMOUNT = (5, 5000)
FRAUD_RISK = (70, 100)
NORMAL_RISK = (1, 69)

# Expected shares used by the mix profile.
FRAUD_RATE = 0.015
STATUS_WEIGHTS = {
    1: {"completed": 0.70, "rejected": 0.30},
    0: {"completed": 0.94, "pending": 0.03, "rejected": 0.03},
}
IP_COUNTRY_WEIGHTS = {"PL": 0.90, "DE": 0.03, "CZ": 0.02, "NL": 0.02, "UA": 0.02, "US": 0.01}
ACCOUNT_STATUS_WEIGHTS = {"active": 0.90, "blocked": 0.07, "closed": 0.03}

# Dimension value rules.
CUSTOMER_SEGMENTS = ["standard", "premium", "business"]
ACCOUNT_TYPES = ["personal", "savings", "business"]
ACCOUNT_CURRENCIES = ["PLN", "EUR", "USD"]
ACCOUNT_STATUSES = ["active", "blocked", "closed"]
DIMENSION_COUNTRY = "Poland"

# Declared column lengths of the dimension tables (VARCHAR limits).
CUSTOMER_LENGTHS = {
    "first_name": 100,
    "last_name": 100,
    "email": 255,
    "city": 100,
    "country": 100,
    "customer_segment": 50,
}
ACCOUNT_LENGTHS = {"account_type": 50, "currency": 10, "status": 50}
MERCHANT_LENGTHS = {"merchant_name": 255, "merchant_category": 100, "city": 100, "country": 100}

CUSTOMER_COLUMNS = [
    "customer_id",
    "first_name",
    "last_name",
    "email",
    "city",
    "country",
    "customer_segment",
    "risk_score",
    "created_at",
]
ACCOUNT_COLUMNS = ["account_id", "customer_id", "account_type", "currency", "status", "opened_at"]
MERCHANT_COLUMNS = ["merchant_id", "merchant_name", "merchant_category", "city", "country"]

DIMENSIONS = {
    "customers": ("customer_id", CUSTOMER_COLUMNS, CUSTOMER_LENGTHS),
    "accounts": ("account_id", ACCOUNT_COLUMNS, ACCOUNT_LENGTHS),
    "merchants": ("merchant_id", MERCHANT_COLUMNS, MERCHANT_LENGTHS),
}
BATCH_COLUMNS = ["batch_id", "batch_row", "batch_time"]
