"""Prefix tree of conversations: which openings they share, and what keeping each shared turn once would save.

Identical conversations collapse into one sequence with a weight. Sequences that others continue are set apart by an
anti-join, which leaves the leaves. Every node is then the sum of the weighted sequences that run through it. A node is
named by a 128-bit checksum of its turns, so no task ever holds a whole conversation, and every step is a join or an
aggregation whose rows grow with the number of turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystream.llm.stored import Steps
from paystream.operators.ordering import in_sequence

#: Turns of one conversation that a task handles together; longer conversations are spread over several tasks.
TURNS_TOGETHER = 10_000
NODE = ["depth", "a", "b"]


def numbered(turns: DataFrame) -> DataFrame:
    """Rows (conv_id, place, role, text) of ``turns`` (conv_id, turn, role, text), place counting from 1 by turn.

    A null turn comes first; turns with the same number follow each other by role, then text. A null role or text
    becomes empty. Turns without a conv_id belong to no conversation and are left out. Repeated rows are turns of
    their own.
    """
    known = turns.where("conv_id is not null").select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    bucket = F.coalesce(F.floor(F.col("turn") / TURNS_TOGETHER), F.lit(-(1 << 62)))
    return in_sequence(known, ["conv_id"], bucket, ["turn", "role", "text"], carried=["turn"]).select("conv_id", "place", "role", "text")


def _cumulated(rows: DataFrame, order: Column, sums: tuple[str, ...] = (), xors: tuple[str, ...] = ()) -> DataFrame:
    """Replaces columns by their running sum or running exclusive or along each conversation, in tasks of bounded size."""
    cut = rows.withColumns({"_order": order, "_part": F.floor(order / TURNS_TOGETHER)})
    inside = Window.partitionBy("conv_id", "_part").orderBy("_order").rowsBetween(Window.unboundedPreceding, 0)
    across = Window.partitionBy("conv_id").orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)
    totals = cut.groupBy("conv_id", "_part").agg(*(F.sum(c).alias(f"_{c}") for c in sums), *(F.bit_xor(c).alias(f"_{c}") for c in xors))
    before = totals.select(
        "conv_id",
        "_part",
        *((F.sum(f"_{c}").over(across) - F.col(f"_{c}")).alias(f"_{c}") for c in sums),
        *(F.bit_xor(f"_{c}").over(across).bitwiseXOR(F.col(f"_{c}")).alias(f"_{c}") for c in xors),
    )
    running = {c: F.sum(c).over(inside) for c in sums} | {c: F.bit_xor(c).over(inside) for c in xors}
    joined = cut.withColumns(running).join(before, ["conv_id", "_part"])
    whole = {c: F.col(c) + F.col(f"_{c}") for c in sums} | {c: F.col(c).bitwiseXOR(F.col(f"_{c}")) for c in xors}
    return joined.withColumns(whole).select(*rows.columns)


def prefix_tree(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree and the node at which each conversation ends.

    ``turns`` has rows (conv_id, place, role, text) as ``numbered`` gives them: places count from 1 without gaps, and
    nothing is null. ``conversations`` (conv_id) names all conversations if some have no turn; those end at the root.

    Nodes are rows (depth, a, b, conv_id, parent_conv_id, n_convs, n_children, n_leaves, saved_bytes). (depth, a, b)
    names the node, a and b being the checksum of its turns; conv_id is the smallest conversation that begins with
    them, n_convs counts these. n_leaves counts the childless nodes at or below the node. saved_bytes is what the texts
    at or below it take beyond their first copy, in UTF-8. Ends are rows (conv_id, depth, a, b). Without any
    conversation both are empty.
    """
    store = Steps(spark, "conversation-tree")
    told = F.struct(F.sha2("role", 256), F.sha2("text", 256))
    marks = turns.select(
        "conv_id",
        F.col("place").cast("long").alias("depth"),
        F.octet_length("text").cast("long").alias("bytes"),
        *(F.xxhash64(F.lit(salt), "place", told).alias(c) for salt, c in enumerate(("a", "b"))),
    )
    marks = store(marks.withColumns({"own_a": F.col("a"), "own_b": F.col("b")}))
    prefixes = store(_cumulated(marks, F.col("depth"), xors=("a", "b"))).select(
        "conv_id", *NODE, "bytes", *(F.col(c).bitwiseXOR(F.col(f"own_{c}")).alias(f"up_{c}") for c in ("a", "b"))
    )

    root = [F.lit(0).cast("long").alias(c) for c in NODE]
    everyone = prefixes.select("conv_id") if conversations is None else conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).union(prefixes.select("conv_id"))
    reached = prefixes.select("conv_id", *NODE).union(everyone.distinct().select("conv_id", *root))
    ends = store(reached.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("end")).select("conv_id", "end.*"))

    sequences = store(ends.groupBy(*NODE).agg(F.count(F.lit(1)).alias("weight"), F.min("conv_id").alias("conv_id")))
    continued = prefixes.select((F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b")).distinct()
    leaves = sequences.join(continued, NODE, "left_anti").select("conv_id", F.lit(True).alias("leaf"))
    weighted = sequences.select("conv_id", "weight").join(leaves, "conv_id", "left").withColumn("leaf", F.coalesce("leaf", F.lit(False)))
    paths = prefixes.join(weighted, "conv_id")
    top = weighted.select("conv_id", *root, *(F.lit(0).cast("long").alias(c) for c in ("bytes", "up_a", "up_b")), "weight", "leaf")
    paths = store(paths.select(*top.columns).union(top))

    nodes = store(
        paths.groupBy(*NODE).agg(
            F.sum("weight").alias("n_convs"),
            F.min("conv_id").alias("conv_id"),
            F.count_if("leaf").alias("n_leaves"),
            F.min(F.when(F.col("leaf"), F.col("conv_id"))).alias("on_path"),
            *(F.max(c).alias(c) for c in ("bytes", "up_a", "up_b")),
        )
    )
    # Each node's saving is booked on one leaf below it; along every leaf's path the savings then add up from its end.
    booked = nodes.select(F.col("on_path").alias("conv_id"), "depth", ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_bytes"))
    along = paths.where("leaf").select("conv_id", *NODE).join(booked, ["conv_id", "depth"], "left").fillna(0, ["saved_bytes"])
    saved = _cumulated(store(along), -F.col("depth"), sums=("saved_bytes",)).groupBy(*NODE).agg(F.sum("saved_bytes").alias("saved_bytes"))

    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(F.count(F.lit(1)).alias("n_children"))
    found = nodes.join(saved, NODE).join(children, NODE, "left").join(above, ["depth", "up_a", "up_b"], "left")
    return found.select(*NODE, "conv_id", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"), "n_leaves", "saved_bytes"), ends


def end_digests(ends: DataFrame) -> DataFrame:
    """Rows (depth, a, b, ends_sha256): the SHA-256 of the ids that end at each node, ascending and joined by commas.

    The ids of a node stream through one task in order, which keeps only the digest so far.
    """

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, hashlib.sha256()
        for batch in batches:
            keys = np.stack([batch[c].to_numpy() for c in NODE], 1)
            starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)]).tolist() if len(keys) else []
            ids, done = batch["conv_id"].to_pylist(), []
            for start, end in zip(starts, [*starts[1:], len(ids)]):
                key, joined = tuple(keys[start].tolist()), ",".join(map(str, ids[start:end])).encode()
                if key == node:
                    joined = b"," + joined
                else:
                    done += [(*node, digest.hexdigest())] if node else []
                    node, digest = key, hashlib.sha256()
                digest.update(joined)
            yield _digest_rows(done)
        yield _digest_rows([(*node, digest.hexdigest())] if node else [])

    ordered = ends.select(*NODE, "conv_id").repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")
    return ordered.mapInArrow(scan, "depth long, a long, b long, ends_sha256 string")


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 4
    return pa.record_batch([pa.array(c, pa.string() if i == 3 else pa.int64()) for i, c in enumerate(columns)], [*NODE, "ends_sha256"])


def shared_openings(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of ``prefix_tree``, each with the digest of the conversations that end there.

    conv_id and depth together name a node. A node at which nothing ends has the digest of an empty text.
    """
    nodes, ends = prefix_tree(spark, turns, conversations)
    return nodes.join(end_digests(ends), NODE, "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
