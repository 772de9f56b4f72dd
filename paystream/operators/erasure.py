"""Erasure of customers who have left: their messages keep the facts of each payment and lose what tells who paid."""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from paystream.functions import json_body
from paystream.operators import conform

#: Fields of a message that say nothing about the person; all others go, unknown ones included.
PAYMENT_FACTS = (
    "event_time", "transaction_id", "merchant_id", "merchant_category", "transaction_type", "channel", "amount", "currency",
    "status", "is_fraud", "risk_score", "source_system",
)
PERSONAL_COLUMNS = ("first_name", "last_name", "email", "city")


def payment_facts(text: str) -> str:
    """The JSON object with its payment facts alone, their values as they were; of a repeated field the last one counts."""
    body = json.loads(text)
    return json.dumps({name: value for name, value in body.items() if name in PAYMENT_FACTS})


@F.pandas_udf(StringType())
def _payment_facts(texts: pd.Series) -> pd.Series:
    sys.set_int_max_str_digits(0)  # a landed body may hold an integer of any length
    return texts.map(payment_facts, na_action="ignore")


def departed_customers(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Ids of customers who own at least one account and whose accounts are all closed."""
    owners = accounts.groupBy("customer_id").agg(F.every(F.coalesce(F.col("status") == "closed", F.lit(False))).alias("left"))
    return customers.join(owners.where("left"), "customer_id", "left_semi").select("customer_id")


def distinct_ids(customer_ids: DataFrame) -> DataFrame:
    return customer_ids.select(F.col("customer_id").cast("long").alias("_id")).distinct()


def with_erased_customer(log: DataFrame, ids: DataFrame, how: str = "left") -> DataFrame:
    """Log rows with ``erased_customer``, the customer that an accepted message names if it is among ``distinct_ids``.

    ``how`` is ``left`` for all rows and ``inner`` for those that name one.
    """
    customer = conform.mended_number(json_body.parse_fields(F.col("raw_json")), "customer_id", "int")
    named = log.withColumn("_named", F.when(F.col("reject_reason").isNull(), customer))
    found = named.join(ids, F.col("_named").cast("long") == F.col("_id"), how)
    return found.select(*log.columns, F.col("_id").cast("int").alias("erased_customer"))


def without_person(found: DataFrame) -> DataFrame:
    """Log rows, those with an ``erased_customer`` reduced to their payment facts; other rows stay as they are."""
    # The condition is part of the function's input, so that Python only gets the bodies to rewrite.
    facts = _payment_facts(F.when(F.col("erased_customer").isNotNull(), F.col("raw_json")))
    return found.withColumn("raw_json", F.coalesce(facts, F.col("raw_json")))


def without_names(customers: DataFrame, customer_ids: DataFrame) -> DataFrame:
    """The customer rows, those of the given ids without name, e-mail and city."""
    marked = customers.join(distinct_ids(customer_ids), F.col("customer_id") == F.col("_id"), "left")
    return marked.withColumns({c: F.when(F.col("_id").isNull(), F.col(c)) for c in PERSONAL_COLUMNS}).drop("_id")
