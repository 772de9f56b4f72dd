"""Connected components of a graph given as links, with Spark joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.plans.common import work_dir


def connected(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Rows (id, component) for every node of ``links`` (a, b: long), component being its smallest node.

    Each round hangs all larger neighbours of a node on the smallest one it sees, then does the same among the
    smaller neighbours. The links end as stars around the smallest node of each component. Rounds grow with the
    logarithm of the longest chain; each is written to the shared checkpoint folder, which keeps the plan short.
    """
    store = work_dir(spark, "components")
    edges, mark, turn = _stored(spark, links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{store}/0"), None, 0
    while True:
        turn += 1
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == mark or not state[0]:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        mark = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        edges = _stored(spark, small.select("e.*").where("a <> b").distinct(), f"{store}/{turn}")


def _stored(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.parquet(path)
