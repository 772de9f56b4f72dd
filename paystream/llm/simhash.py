"""Near-duplicate detection with 64-bit SimHash fingerprints and a distributed index in Gray order.

Spark deals the distinct fingerprints out by masked bit patterns, the topmost nodes of the index: fingerprints within
the distance share at least one of these nodes. A node that is too large for one task is divided into nodes that share
more bits. Below them each task builds the rest of the index (``gray_index``).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.llm.components import connected
from paystream.llm.gray_index import finer_masks, near_pairs
from paystream.llm.row_keys import ROW_KEY, with_row_key
from paystream.plans.common import work_dir
from paystream.sources.tables import read_table

SHINGLE_WORDS, MAX_BITS = 4, 4
#: Most fingerprints that one index node hands to a task.
NODE_ROWS = 16_384
#: Shingles hashed at once, so a very long text needs little more memory than itself.
SLICE = 65_536


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the lower-cased (A-Z) word shingles of a text, repeats included; 0 without any word.

    A shingle's hash is the XXH64 of its words joined by single spaces, with seed 42. A bit is set if more than half
    of the hashes have it.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = np.concatenate(([0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)))
    width = min(shingle_words, len(words))
    total = len(words) - width + 1
    ones = np.zeros(64, np.int64)
    for at in range(0, total, SLICE):
        n = min(SLICE, total - at)
        spans = zip(starts[at : at + n].tolist(), (starts[at + width : at + width + n] - 1).tolist())
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans), ">u8", n)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > total).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, others: tuple[str, ...] = ()) -> DataFrame:
    """Rows (doc_id, pattern), pattern being the fingerprint as a signed 64-bit number, and the columns ``others``."""

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py(), shingle_words) for text in batch["text"]]
            yield pa.record_batch({"doc_id": batch["doc_id"].cast(pa.int64()), "pattern": pa.array(prints, pa.int64())} | {n: batch[n] for n in others})

    schema = ", ".join(["doc_id long, pattern long", *(f"`{n}` {docs.schema[n].dataType.simpleString()}" for n in others)])
    return docs.select(F.col("doc_id").cast("long"), "text", *others).mapInArrow(scan, schema)


def _descend(rows: DataFrame, distance: int) -> DataFrame:
    """Deals rows (mask, pattern, node, label) out to the index nodes below their mask, keyed (mask, shared)."""

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            masks = batch["mask"].to_numpy()
            for mask in np.unique(masks):
                part = batch.filter(pa.array(masks == mask))
                patterns = part["pattern"].to_numpy()
                for finer in finer_masks(int(mask) & (1 << 64) - 1, distance):
                    signed = np.uint64(finer).astype(np.int64)
                    yield pa.record_batch(
                        [pa.array(np.full(len(patterns), signed)), pa.array(patterns & signed), *(part[c] for c in ("pattern", "node", "label"))],
                        names=["mask", "shared", "pattern", "node", "label"],
                    )

    return rows.select("mask", "pattern", "node", "label").mapInArrow(scan, "mask long, shared long, pattern long, node long, label long")


def _links_within_nodes(rows: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) between the ``node`` values whose patterns are within the distance, for each (mask, shared)."""

    def index(rows: pa.Table) -> pa.RecordBatch:
        mask, shared, pattern, node, label = (rows[c].to_numpy() for c in ("mask", "shared", "pattern", "node", "label"))
        group = np.cumsum(np.r_[0, (mask[1:] != mask[:-1]) | (shared[1:] != shared[:-1])])
        a, b = near_pairs(group, pattern.view(np.uint64), label, distance)
        return pa.record_batch({"a": node[a], "b": node[b]})

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(len(x) for x in held) >= 8 * NODE_ROWS:
                table = pa.Table.from_batches(held).combine_chunks()
                last = (table["mask"].to_numpy() == table["mask"][-1].as_py()) & (table["shared"].to_numpy() == table["shared"][-1].as_py())
                cut = int(np.argmax(last))  # the last node may go on in the next batch
                if cut:
                    yield index(table.slice(0, cut))
                held = table.slice(cut).to_batches()
        if held and sum(map(len, held)):
            yield index(pa.Table.from_batches(held))

    return rows.repartition("mask", "shared").sortWithinPartitions("mask", "shared").mapInArrow(scan, "a long, b long")


def _near_equal(nodes: DataFrame, distance: int) -> DataFrame:
    """Links fingerprints that agree on all but ``distance`` given bits; such a group is within the distance as a whole."""
    gaps = [~(((1 << distance) - 1) << at) & (1 << 64) - 1 for at in range(0, 64, distance)] if distance else []
    masks = F.array(*[F.lit(int(np.uint64(g).astype(np.int64))) for g in gaps])
    keyed = nodes.select("node", "pattern", F.explode(masks).alias("mask")).select("node", "mask", F.col("pattern").bitwiseAND(F.col("mask")).alias("shared"))
    lowest = keyed.groupBy("mask", "shared").agg(F.min("node").alias("low"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return keyed.join(lowest, ["mask", "shared"]).where("node <> low").select(F.col("node").alias("a"), F.col("low").alias("b")).distinct()


def near_duplicates(
    spark: SparkSession, docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, node_rows: int = NODE_ROWS
) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, fingerprint (16 hex digits) and component_id.

    Fingerprints link when at most ``max_bits`` bits differ; component_id is the smallest doc_id reachable over such
    links. A text without words, or null, has fingerprint zero and links like any other. A null doc_id takes part in
    no group of its own making but gets the component of its fingerprint, null if no other row has it. Repeated rows
    repeat in the result; an empty table gives no rows; further columns are ignored.
    """
    path = f"{work_dir(spark, 'simhash-prints')}/prints"
    fingerprints(docs, shingle_words).write.parquet(path)
    found = _components(spark, spark.read.parquet(path), max_bits, node_rows)
    return found.select("doc_id", F.lower(F.lpad(F.hex("pattern"), 16, "0")).alias("fingerprint"), "component_id")


def _components(spark: SparkSession, prints: DataFrame, max_bits: int = MAX_BITS, node_rows: int = NODE_ROWS) -> DataFrame:
    """Adds component_id to stored rows (doc_id, pattern)."""
    store = work_dir(spark, "simhash")
    prints.where("doc_id is not null").groupBy("pattern").agg(F.min("doc_id").alias("node")).write.parquet(f"{store}/nodes")
    nodes = spark.read.parquet(f"{store}/nodes")

    dense = connected(spark, _near_equal(nodes, max_bits)) if max_bits else None
    labelled = nodes.withColumn("label", F.col("node"))
    if dense is not None:
        labelled = nodes.join(dense, nodes["node"] == dense["id"], "left").select("pattern", "node", F.coalesce("component", "node").alias("label"))
    labelled.withColumn("mask", F.lit(0).cast("long")).write.parquet(f"{store}/level-0")
    links, level, depth = labelled.where("node <> label").select(F.col("node").alias("a"), F.col("label").alias("b")), spark.read.parquet(f"{store}/level-0"), 0
    while True:
        depth += 1
        dealt = _descend(level, max_bits)
        sizes = dealt.groupBy("mask", "shared").agg(F.count(F.lit(1)).alias("n"), F.min("label").alias("l"), F.max("label").alias("h"))
        sizes.where("n > 1 and l < h").select("mask", "shared", "n").write.parquet(f"{store}/sizes-{depth}")
        sizes = spark.read.parquet(f"{store}/sizes-{depth}")
        _links_within_nodes(dealt.join(sizes.where(F.col("n") <= node_rows), ["mask", "shared"]), max_bits).distinct().write.parquet(f"{store}/links-{depth}")
        links = links.union(spark.read.parquet(f"{store}/links-{depth}"))
        large = sizes.where(F.col("n") > node_rows)
        if large.isEmpty():
            break
        dealt.join(large, ["mask", "shared"]).select("mask", "pattern", "node", "label").write.parquet(f"{store}/level-{depth}")
        level = spark.read.parquet(f"{store}/level-{depth}")

    components = connected(spark, links)
    reached = nodes.join(components, nodes["node"] == components["id"], "left").select("pattern", F.coalesce("component", "node").alias("component_id"))
    return prints.join(reached, "pattern", "left")


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of nearly equal texts over the whole documents table."""
    return near_duplicates(spark, read_table(spark, sf_dir, "documents"))


def one_of_each_group(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The document with the smallest id of each group, with all its columns.

    A row without a doc_id stays only if all of its group lack one; of rows that repeat the smallest id one stays.
    """
    keyed = with_row_key(spark, docs)
    store = work_dir(spark, "simhash-rows")
    numbered = keyed.select(F.monotonically_increasing_id().alias("number"), F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", ROW_KEY).alias("source"), "text")
    fingerprints(numbered.withColumnRenamed("number", "doc_id"), others=("source",)).write.parquet(f"{store}/prints")
    prints = spark.read.parquet(f"{store}/prints")
    kept = _components(spark, prints).groupBy("component_id").agg(F.min("source").alias("source")).select(F.col(f"source.{ROW_KEY}").alias(ROW_KEY))
    return keyed.join(kept, ROW_KEY, "left_semi").drop(ROW_KEY)
