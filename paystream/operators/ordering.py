"""Numbering and neighbours of rows in a long order, without one task per key.

A key with very many rows would keep a single window task busy. Here the order is cut into buckets; each bucket is
numbered on its own, and a summary with one row per bucket links them together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Row numbers of a load batch that share a bucket.
ROWS_PER_BUCKET = 100_000


def in_sequence(
    rows: DataFrame, keys: Sequence[str], bucket: Column, order: Sequence[str], carried: Sequence[str] = ()
) -> DataFrame:
    """``rows`` with ``place``, their number from 1 within their keys, and the ``carried`` columns of the row before
    and after as structs ``previous`` and ``following``, NULL at the ends.

    ``bucket`` must not fall as ``order`` rises, and neither it nor a key may be NULL. The rows are read twice, so
    store costly ones first.
    """
    cut = rows.withColumn("_bucket", bucket)
    values, rank = F.struct(*(carried or order)), F.struct(*order)
    inside = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    across = Window.partitionBy(*keys).orderBy("_bucket")
    ends = (
        cut.groupBy(*keys, "_bucket")
        .agg(F.count(F.lit(1)).alias("_size"), F.min_by(values, rank).alias("_first"), F.max_by(values, rank).alias("_last"))
        .select(
            *keys,
            "_bucket",
            (F.sum("_size").over(across) - F.col("_size")).alias("_ahead"),
            F.lag("_last").over(across).alias("_left"),
            F.lead("_first").over(across).alias("_right"),
        )
    )
    placed = cut.select(
        "*",
        F.row_number().over(inside).alias("_place"),
        F.lag(values).over(inside).alias("_before"),
        F.lead(values).over(inside).alias("_after"),
    )
    return placed.join(ends, [*keys, "_bucket"]).select(
        *rows.columns,
        (F.col("_ahead") + F.col("_place")).alias("place"),
        F.coalesce("_before", "_left").alias("previous"),
        F.coalesce("_after", "_right").alias("following"),
    )


def batch_bucket() -> Column:
    """Bucket of a load batch's row: its batch and the range its row number lies in."""
    return F.struct("batch_id", F.floor(F.col("batch_row") / ROWS_PER_BUCKET).alias("part"))
