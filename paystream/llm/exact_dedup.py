"""Exact deduplication of documents with a keyed streaming state that never expires.

Every document becomes a narrow row: the SHA-256 of its text without white space, its length, its id and the place
in the files that holds it. A stream over these rows keeps one state entry per digest on disk (RocksDB): how often the digest
occurred, and the id and locator of the document that stays. A digest seen before is only a hit: the texts behind
it are then read through their locators and compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.llm.row_keys import ROW_KEY, with_row_key
from paystream.plans.common import work_dir
from paystream.sources.tables import read_table

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def squeezed(text: Column) -> Column:
    """The text without any of the characters space, tab, line feed, vertical tab, form feed, carriage return."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def _best(rows: str = "doc_id") -> Column:
    """Order among equal texts: longest original first, then smallest id; a missing id comes last."""
    return F.struct(-F.col("n_chars"), F.col(rows).isNull().alias("no_id"), F.col(rows), F.col("locator"), F.col("row"))


def _run_state(spark: SparkSession, landing: str, schema, checkpoint: str) -> DataFrame:
    """Feeds the landed rows to the keyed state until all are taken in; returns the state's entries."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    session.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")  # partitions may be many and small
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage", "true")
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB", "128")
    (
        session.readStream.schema(schema)
        .parquet(landing)
        .groupBy("digest")
        .agg(F.min(_best()).alias("best"), F.count(F.lit(1)).alias("group_size"))
        .writeStream.format("noop")
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return session.read.format("statestore").load(checkpoint)


def deduplicate(spark: SparkSession, docs: DataFrame, digest_bits: int = 256) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal when they match after white space is deleted; a null text counts as empty, and all empty
    texts form one group. The longest original stays, then the smallest doc_id; a row without a doc_id stays only
    if all of its group lack one. Repeated rows count as copies, of which one is kept. An empty table gives no
    rows; further columns are ignored. ``digest_bits`` shortens the state's key, which makes different texts meet
    under one key; the comparison of the full texts then separates them.
    """
    return _result(_grouped(spark, with_row_key(spark, docs), digest_bits))


def _grouped(spark: SparkSession, docs: DataFrame, digest_bits: int = 256) -> DataFrame:
    """Per row of ``docs``, which has row keys: its key as ``locator``, and its group's best row and size as ``g``."""
    store = work_dir(spark, "exact-dedup")
    body = squeezed(F.col("text"))
    rows = docs.select("doc_id", "text", F.col(ROW_KEY).alias("locator"))
    rows.select(
        "doc_id",
        "locator",
        F.length(F.coalesce("text", F.lit(""))).alias("n_chars"),
        F.sha2(body, 256).alias("text_sha256"),
        F.monotonically_increasing_id().alias("row"),
    ).withColumn("digest", F.substring("text_sha256", 1, digest_bits // 4)).write.parquet(f"{store}/landed")
    landed = spark.read.parquet(f"{store}/landed")
    if landed.isEmpty():
        return landed.select("*", F.struct(_best().alias("best"), F.lit(1).cast("long").alias("group_size")).alias("g"))
    _run_state(spark, f"{store}/landed", landed.schema, f"{store}/state").select(
        F.col("key.digest"), F.struct("value.*").alias("g")
    ).write.parquet(f"{store}/groups")
    groups = spark.read.parquet(f"{store}/groups")
    entry = groups.select("digest", F.struct(*[F.col("g")[c].alias(n) for c, n in zip(groups.schema["g"].dataType.names, ("best", "group_size"))]).alias("g"))
    members = landed.join(entry, "digest")

    hits = members.where(F.col("g.group_size") > 1).select("doc_id", "locator", "digest", "text_sha256", "n_chars", "row", _stays().alias("stays"))
    read = hits.join(rows.select("locator", body.alias("body")), "locator")
    held = read.where("stays").select(F.col("digest").alias("_digest"), F.col("body").alias("held"))
    read.join(held, (F.col("digest") == F.col("_digest")) & (F.col("body") != F.col("held"))).select(
        *hits.columns, "body"
    ).write.parquet(f"{store}/unequal")
    unequal = spark.read.parquet(f"{store}/unequal")
    if unequal.isEmpty():
        return members
    return _by_full_text(members, unequal)


def _by_full_text(members: DataFrame, unequal: DataFrame) -> DataFrame:
    """Splits the groups in which texts differ: such texts are grouped by their whole content."""
    apart = unequal.dropDuplicates(["row"])
    own = apart.groupBy("digest", "body").agg(F.min(_best()).alias("best"), F.count(F.lit(1)).alias("group_size"))
    moved = apart.join(own, ["digest", "body"]).select("row", F.struct("best", "group_size").alias("own"))
    lost = apart.groupBy("digest").agg(F.count(F.lit(1)).alias("lost"))
    return (
        members.join(moved, "row", "left")
        .join(lost, "digest", "left")
        .withColumn(
            "g",
            F.coalesce(
                F.col("own"),
                F.struct(F.col("g.best").alias("best"), (F.col("g.group_size") - F.coalesce("lost", F.lit(0))).alias("group_size")),
            ),
        )
    )


def _stays() -> Column:
    return F.col("row") == F.col("g.best.row")


def _result(members: DataFrame) -> DataFrame:
    return members.select(
        "doc_id",
        F.col("g.best.doc_id").alias("keep_id"),
        F.col("g.group_size").alias("group_size"),
        _stays().alias("kept"),
        "text_sha256",
    )


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of equal texts over the whole documents table, and which document of each stays."""
    return deduplicate(spark, read_table(spark, sf_dir, "documents"))


def without_copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns: one row of each group, whether or not its id is null or repeated."""
    keyed = with_row_key(spark, docs)
    kept = _grouped(spark, keyed).where(_stays()).select(F.col("locator").alias(ROW_KEY))
    return keyed.join(kept, ROW_KEY, "left_semi").drop(ROW_KEY)
