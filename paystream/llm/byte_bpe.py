"""Byte-level BPE encoding and decoding with a public rank file, long texts being split over tasks.

A text longer than a chunk is cut into overlapping chunks, each split into pre-tokens on its own. A chunk may begin
inside a pre-token, but the split pattern looks ahead only: from the first boundary that two chunks agree on, they
agree for good. The text is cut there and the parts are encoded in parallel. Decoding joins the raw bytes of the ids.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystream.sources.tables import read_table

#: How the vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK, OVERLAP = 32_768, 1_024
#: Characters after a boundary that can still change it: the longest contraction.
LOOKAHEAD = 3
#: Ids in one batch handed back to Spark.
BATCH_IDS = 1 << 20


@cache
def encoding(rank_file: str) -> tiktoken.Encoding:
    """The tokenizer of a rank file with one base64 token and its rank a line."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(rank_file), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _encode(rows: DataFrame, rank_file: str, keys: str) -> DataFrame:
    """Replaces ``text`` by ``ids``; ``keys`` gives the other columns with their types."""
    names = [part.split()[0] for part in keys.split(",")]

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoding(rank_file)
        for batch in batches:
            start, ids, sizes = 0, [], [0]
            for i, text in enumerate(batch["text"], 1):
                ids.append(np.array(tokenizer.encode_ordinary(text.as_py() or ""), np.int32))
                sizes.append(sizes[-1] + len(ids[-1]))
                if sizes[-1] >= BATCH_IDS or i == len(batch):
                    lists = pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(np.concatenate(ids)))
                    yield pa.record_batch([*(batch[k][start:i] for k in names), lists], names=[*names, "ids"])
                    start, ids, sizes = i, [], [0]

    return rows.select(*names, "text").mapInArrow(scan, f"{keys}, ids array<int>")


def _overlapping(rows: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """Chunks (row, doc_id, k, text) of ``chunk`` characters and the following ``overlap``."""

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, doc_id, value in zip(batch["row"], batch["doc_id"], batch["text"]):
                text = value.as_py()
                for k in range(-(-len(text) // chunk)):
                    yield pa.record_batch(
                        [pa.array([row.as_py()], pa.int64()), pa.array([doc_id.as_py()], pa.int64()), pa.array([k], pa.int32()), pa.array([text[k * chunk : (k + 1) * chunk + overlap]])],
                        names=["row", "doc_id", "k", "text"],
                    )

    return rows.mapInArrow(scan, "row long, doc_id long, k int, text string")


def _boundaries(chunks: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """Adds the pre-token starts, counted within the text, in what a chunk shares with the one before and after it."""

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before, after = [], []
            for k, value in zip(batch["k"].to_pylist(), batch["text"]):
                text = value.as_py()
                starts = [m.start() for m in regex.finditer(SPLIT, text) if m.start() <= len(text) - LOOKAHEAD]
                before.append([k * chunk + s for s in starts if s < overlap])
                after.append([k * chunk + s for s in starts if s >= chunk])
            yield pa.record_batch([*batch.columns, pa.array(before, pa.list_(pa.int64())), pa.array(after, pa.list_(pa.int64()))], names=[*batch.schema.names, "before", "after"])

    return chunks.mapInArrow(scan, "row long, doc_id long, k int, text string, before array<long>, after array<long>")


def _encode_long(rows: DataFrame, rank_file: str, chunk: int, overlap: int) -> DataFrame:
    keyed = rows.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    split = _boundaries(_overlapping(keyed, chunk, overlap).repartition("row", "k"), chunk, overlap)
    order, whole = Window.partitionBy("row").orderBy("k"), Window.partitionBy("row")
    met = F.array_min(F.array_intersect("before", F.lag("after").over(order)))
    stitched = (
        split.withColumn("start", F.when(F.col("k") == 0, F.lit(0).cast("long")).otherwise(met))
        .withColumn("stop", F.lead("start").over(order))
        .withColumn("meets", F.min(F.col("start").isNotNull()).over(whole))
    )
    offset = F.col("k") * F.lit(chunk)
    length = F.coalesce(F.col("stop") - F.col("start"), F.length("text").cast("long"))
    parts = stitched.where("meets").select("row", "doc_id", "k", F.substring("text", (F.col("start") - offset + 1).cast("int"), length.cast("int")).alias("text"))
    # chunks with a pre-token longer than their overlap never agree; such a text is put together again
    heads = F.array_sort(F.collect_list(F.struct("k", F.substring("text", 1, chunk).alias("head"))))
    rest = stitched.where("not meets").groupBy("row", "doc_id").agg(F.array_join(heads["head"], "").alias("text")).select("row", "doc_id", F.lit(0).alias("k"), "text")
    encoded = _encode(parts.union(rest).repartition("row", "k"), rank_file, "row long, doc_id long, k int")
    return encoded.groupBy("row", "doc_id").agg(F.array_sort(F.collect_list(F.struct("k", "ids"))).alias("parts")).select("doc_id", F.flatten("parts.ids").alias("ids"))


def encode(docs: DataFrame, rank_file: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id and ids, as the tokenizer gives them for the whole text.

    A null or empty text has no ids. Repeated rows and null ids are kept as they are; an empty table gives no rows;
    further columns are ignored. Text that looks like a special token is ordinary text.
    """
    long = F.length("text") > chunk
    short = docs.where(~F.coalesce(long, F.lit(False))).select(F.col("doc_id").cast("long"), "text")
    return _encode(short, rank_file, "doc_id long").union(_encode_long(docs.where(long), rank_file, chunk, overlap))


def decode(tokens: DataFrame, rank_file: str) -> DataFrame:
    """Adds the ``decoded`` bytes to rows with ``ids``."""

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoding(rank_file)
        for batch in batches:
            texts = [tokenizer.decode_bytes(ids.values.to_pylist() if ids.is_valid else []) for ids in batch["ids"]]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.binary())], names=[*batch.schema.names, "decoded"])

    schema = ", ".join(f"`{name}` {kind}" for name, kind in tokens.dtypes)
    return tokens.mapInArrow(scan, f"{schema}, decoded binary")


def checked_tokens(docs: DataFrame, rank_file: str) -> DataFrame:
    """Per document doc_id, ids, n_tokens and the SHA-256 of the text that the ids decode to."""
    tokens = decode(encode(docs, rank_file), rank_file)
    return tokens.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), F.sha2("decoded", 256).alias("decoded_sha256"))


def joined_ids(ids: Column) -> Column:
    return F.array_join(ids.cast("array<string>"), " ")


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document, with digests of the ids and of the text they decode to."""
    tokens = checked_tokens(read_table(spark, sf_dir, "documents"), default_rank_file())
    return tokens.select("doc_id", "n_tokens", F.sha2(joined_ids(F.col("ids")), 256).alias("ids_sha256"), "decoded_sha256")
