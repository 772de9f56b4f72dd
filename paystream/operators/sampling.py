"""Repeatable draws keyed by record id: weighted status, masked amounts and a stratified sample.

Each draw hashes ``seed:record_id`` with MD5 and reads leading hex digits as an unsigned integer, so a record
always gets the same draw, on any cluster and in any partitioning, and no state or shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystream.schemas import HOUR_COLUMNS, STATUS_WEIGHTS

# Masking bands in cents by fraud label: (low, high), inclusive.
FRAUD_CENTS = (200_000, 2_500_000)
NORMAL_CENTS = (500, 500_000)
# Share of non-fraud records a sample keeps, in ten-thousandths, and the weight each kept one carries.
SAMPLE_KEEP = 500
SAMPLE_SCALE = 10_000


def hash_digits(seed: str, key: Column, digits: int) -> Column:
    """The first ``digits`` hex digits of md5('seed:key') as an unsigned integer (exact as DECIMAL(20,0))."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    return F.conv(F.substring(digest, 1, digits), 16, 10).cast("decimal(20,0)")


def _labelled(landed: DataFrame) -> DataFrame:
    return landed.where(F.col("is_fraud").isin(0, 1))


def assign_weighted(landed: DataFrame, seed: str = "status") -> DataFrame:
    """A status drawn per record with the weights of its fraud label."""
    x = F.pmod(hash_digits(seed, F.col("record_id"), 8), F.lit(100)).cast("int")

    def pick(weights: dict[str, float]) -> Column:
        out, cumulative = None, 0
        for status, weight in weights.items():
            cumulative += round(weight * 100)
            cond = x < cumulative
            out = F.when(cond, F.lit(status)) if out is None else out.when(cond, F.lit(status))
        return out

    drawn = F.when(F.col("is_fraud") == 1, pick(STATUS_WEIGHTS[1])).otherwise(pick(STATUS_WEIGHTS[0]))
    return _labelled(landed).select(*HOUR_COLUMNS, "record_id", "is_fraud", drawn.alias("drawn_status"))


def assign_in_range(landed: DataFrame, seed: str = "amount") -> DataFrame:
    """Each amount replaced by a uniform draw in the cent band of its fraud label."""
    h = hash_digits(seed, F.col("record_id"), 15)
    fraud = F.col("is_fraud") == 1
    low = F.when(fraud, F.lit(FRAUD_CENTS[0])).otherwise(F.lit(NORMAL_CENTS[0]))
    high = F.when(fraud, F.lit(FRAUD_CENTS[1])).otherwise(F.lit(NORMAL_CENTS[1]))
    cents = low + F.pmod(h, high - low + 1)
    return _labelled(landed).select(
        *HOUR_COLUMNS, "record_id", "is_fraud", (cents / 100).cast("decimal(12,2)").alias("masked_amount")
    )


def stratified_sample(landed: DataFrame, seed: str = "sample") -> DataFrame:
    """Every fraud with weight 1, and a repeatable share of the other records with the inverse weight."""
    bucket = F.pmod(hash_digits(seed, F.col("record_id"), 8), F.lit(SAMPLE_SCALE))
    fraud = F.coalesce(F.col("is_fraud") == 1, F.lit(False))
    return (
        landed.where(fraud | (bucket < SAMPLE_KEEP))
        .select(
            *HOUR_COLUMNS, "record_id", "is_fraud",
            F.when(fraud, F.lit(1.0)).otherwise(F.lit(SAMPLE_SCALE / SAMPLE_KEEP)).alias("sample_weight"),
        )
    )


def audit_sample(transactions: DataFrame, size: int = 1000, seed: str = "audit") -> DataFrame:
    """``size`` transactions drawn without replacement, larger amounts with greater chance, and their place in the draw.

    Each transaction waits an exponential time whose rate is its amount; the first to come are drawn. Spark keeps only
    the first ``size`` of each task. Amounts of zero or less, and NULL, can't be drawn.
    """
    share = (hash_digits(seed, F.col("transaction_id"), 15).cast("double") + 0.5) / float(16**15)
    scored = transactions.where(F.col("amount") > 0).select(
        "transaction_id", "amount", (-F.log(share) / F.col("amount").cast("double")).alias("_score")
    )
    first = ["_score", "transaction_id"]
    drawn = scored.orderBy(*first).limit(size)
    return drawn.select(F.row_number().over(Window.orderBy(*first)).cast("bigint").alias("draw"), "transaction_id", "amount")
