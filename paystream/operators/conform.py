"""Cleaning of current-state transactions: respelled list values, numbers recovered from text, times in UTC, and a
report of what was repaired and what could not be."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from paystream.functions import hours, json_body
from paystream.operators.silver import DELIVERY_ORDER
from paystream.schemas import (
    ACCOUNT_CURRENCIES,
    CHANNELS,
    EVENT_FIELDS,
    IP_COUNTRIES,
    MERCHANT_CATEGORIES,
    STATUSES,
    TRANSACTION_TYPES,
)

SPELLINGS = {
    "merchant_category": MERCHANT_CATEGORIES,
    "transaction_type": TRANSACTION_TYPES,
    "channel": CHANNELS,
    "status": STATUSES,
    "ip_country": IP_COUNTRIES,
    "currency": ACCOUNT_CURRENCIES,
}


@F.pandas_udf(StringType())
def _composed(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: unicodedata.normalize("NFC", text), na_action="ignore")


def _trimmed(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def _without_case(text: Column) -> Column:
    """The text with A-Z in lower case; other letters stay, since some of them would turn into ASCII ones."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _respelled(text: Column, spellings: list[str]) -> Column:
    plain = _without_case(_trimmed(text))
    return F.coalesce(*[F.when(plain == value.lower(), F.lit(value)) for value in spellings])


def composed_text(text: Column) -> Column:
    """Text without surrounding blanks in composed Unicode; only texts with letters beyond ASCII go through Python."""
    trimmed = _trimmed(text)
    composed = _composed(F.when(trimmed.rlike(r"[^\x00-\x7F]"), trimmed))
    return F.coalesce(composed, trimmed)


def _number(text: Column, spark_type: str) -> Column:
    plain = r"^[0-9]+$" if spark_type == "int" else r"^-?[0-9]+(\.[0-9]+)?$"
    trimmed = _trimmed(text)
    return F.when(trimmed.rlike(plain), trimmed).try_cast(spark_type)


def mended_number(body: Column, name: str, kind: str) -> Column:
    """A number field of a parsed body, also when it was sent as text."""
    return F.coalesce(json_body.typed_field(body, name, kind), _number(json_body.string_field(body, name), kind)).cast(kind)


def latest_bodies(accepted: DataFrame) -> DataFrame:
    """The text of the latest delivered version per transaction id."""
    named = accepted.withColumn("transaction_id", json_body.string_field(json_body.parse_fields(F.col("raw_json")), "transaction_id"))
    latest = F.max_by("raw_json", F.struct(*DELIVERY_ORDER))
    return named.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id").agg(latest.alias("raw_json"))


def conform(bodies: DataFrame) -> DataFrame:
    """Clean event columns of each body, with ``repaired`` and ``unfit`` naming columns that were mended or lost."""
    body = F.col("_body")
    parsed = bodies.select("transaction_id", json_body.parse_fields(F.col("raw_json")).alias("_body"))
    raw = parsed.select(
        "transaction_id",
        *[json_body.string_field(body, name).alias(f"_text_{name}") for name, _ in EVENT_FIELDS],
        *[json_body.typed_field(body, name, kind).alias(f"_typed_{name}") for name, kind in EVENT_FIELDS if kind != "string"],
        *[(F.coalesce(json_body.field_type(body, name), F.lit("VOID")) != "VOID").alias(f"_given_{name}") for name, _ in EVENT_FIELDS],
    )
    clean, repaired = {}, {}
    for name, kind in EVENT_FIELDS:
        text = F.col(f"_text_{name}")
        if kind != "string":
            clean[name] = F.coalesce(F.col(f"_typed_{name}"), _number(text, kind)).cast(kind)
            repaired[name] = F.col(name).isNotNull() & text.isNotNull()
        elif name == "event_time":
            clean[name] = hours.written_instant(text)
        elif name in SPELLINGS or name == "city":
            clean[name] = composed_text(text) if name == "city" else _respelled(text, SPELLINGS[name])
            repaired[name] = F.col(name) != text
        else:
            clean[name] = text

    def listed(conditions: dict[str, Column]) -> Column:
        names = [F.when(conditions[name], F.lit(name)) for name in sorted(conditions)]
        return F.filter(F.array(*names), lambda name: name.isNotNull())

    unfit = {name: F.col(f"_given_{name}") & F.col(name).isNull() for name in clean}
    columns = ["transaction_id", *[name for name in clean if name != "transaction_id"]]
    cleaned = raw.withColumns({name: value for name, value in clean.items() if name != "transaction_id"})
    return cleaned.select(*columns, listed(repaired).alias("repaired"), listed(unfit).alias("unfit"))
