"""Customers stored more than once under different ids, also with small typing errors.

Texts at most one edit apart share a text that lacks one character of either, or one is the other's. So each text is
looked up by itself and by itself without one character, and only texts that meet there are compared. Few can meet:
they all differ from the shared text by one inserted character. Equal e-mails count as one text before that, so one
that very many customers share is looked up once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystream.operators.conform import composed_text
from paystream.operators.graph import connected_components


def _plain(text: str) -> Column:
    return F.lower(composed_text(F.col(text)))


def _lookups(text: Column) -> Column:
    """Hashes of a text and of the text without each of its characters."""
    lacking = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.xxhash64(F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))))
    return F.array_distinct(F.concat(F.array(F.xxhash64(text)), F.when(text != "", lacking).otherwise(F.array().cast("array<bigint>"))))


def _near(a: Column, b: Column) -> Column:
    return F.levenshtein(a, b, 1).between(0, 1)


def _near_texts(texts: DataFrame, column: str) -> DataFrame:
    """Pairs (a, b), a before b, of distinct texts that are one edit apart."""
    keyed = texts.select(F.col(column), F.explode(_lookups(F.col(column))).alias("_lookup"))
    left, right = keyed.withColumnRenamed(column, "a"), keyed.withColumnRenamed(column, "b")
    # There are many lookups to a text, more than their size seems to Spark, so neither side may go to every task.
    return left.join(right.hint("merge"), "_lookup").where((F.col("a") < F.col("b")) & _near(F.col("a"), F.col("b"))).select("a", "b").distinct()


def duplicate_customers(customers: DataFrame) -> DataFrame:
    """Per customer that matches another: the smallest id of its group and the group's size.

    Two match if their e-mails are equal, or if their e-mails and their full names are each at most one edit apart.
    Case, surrounding blanks and Unicode form don't count; a customer without an e-mail matches nobody. Matches chain.
    """
    name = F.concat_ws(" ", *[F.coalesce(_plain(c), F.lit("")) for c in ("first_name", "last_name")])
    known = customers.select("customer_id", _plain("email").alias("email"), name.alias("name")).where(F.col("email") != "").checkpoint()
    emails = known.groupBy("email").agg(F.min("customer_id").alias("customer_id"), F.count(F.lit(1)).alias("customers")).checkpoint()

    near = _near_texts(emails, "email").checkpoint()
    named = known.select("email", "name").distinct()

    def names_of(side: str) -> DataFrame:
        found = near.join(named.withColumnRenamed("email", side), side)
        return found.select("a", "b", F.col("name").alias(f"name_{side}"), F.explode(_lookups(F.col("name"))).alias("_lookup"))

    alike = names_of("a").join(names_of("b").hint("merge"), ["a", "b", "_lookup"]).where(_near(F.col("name_a"), F.col("name_b"))).select("a", "b").distinct()

    # What joins customers: a shared e-mail, or a pair of e-mails with like names.
    shared = known.join(emails.where("customers > 1").select("email"), "email").select("customer_id", F.xxhash64("email").alias("device_id"))
    ends = alike.select(F.explode(F.array("a", "b")).alias("email"), F.xxhash64("a", "b").alias("device_id"))
    linked = ends.join(emails.select("email", "customer_id"), "email").select("customer_id", "device_id")
    groups = connected_components(shared.union(linked).checkpoint())
    sizes = groups.groupBy("label").agg(F.count(F.lit(1)).alias("group_customers"))
    return groups.join(sizes, "label").select("customer_id", F.col("label").alias("group_id"), "group_customers")
