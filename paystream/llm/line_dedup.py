"""Removal of lines that many documents share, such as menus, notices and boilerplate."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.sources.tables import read_table

BLANKS = b" \t\n\v\f\r"
#: UTF-8 needs at most so many bytes for a code point.
WIDEST = 4


def line_keys(text: str | None, min_chars: int) -> list[bytes | None]:
    """Per line a 128-bit hash of its trimmed text with A-Z lower-cased; None for lines under ``min_chars``."""
    keys: list[bytes | None] = []
    for line in (text or "").encode("utf-8", "surrogatepass").split(b"\n"):
        line = line.strip(BLANKS).lower()
        long = len(line) >= min_chars and (len(line) >= WIDEST * min_chars or len(line.decode("utf-8", "surrogatepass")) >= min_chars)
        keys.append(xxhash.xxh3_128_digest(line) if long else None)
    return keys


def drop_shared_lines(docs: DataFrame, min_documents: int = 2, min_chars: int = 10) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, text without the shared lines, n_lines and n_dropped.

    Lines are compared without white space at their ends and in lower case (A-Z). Those of at least ``min_chars``
    code points that occur in at least ``min_documents`` documents stay only in the document with the smallest id.
    The rest keep their order. A null or empty text is one empty line. Rows without a doc_id never count as the
    smallest unless all lack one. Repeated rows are treated alike, each counting as a document towards
    ``min_documents``. An empty table gives no rows; further columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")

    def explode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [list({k for k in line_keys(text.as_py(), min_chars) if k}) for text in batch["text"]]
            halves = np.frombuffer(b"".join(k for own in keys for k in own), np.int64).reshape(-1, 2)
            ids = batch["doc_id"].take(pa.array(np.repeat(np.arange(len(keys)), [len(own) for own in keys])))
            yield pa.record_batch({"doc_id": ids, "high": pa.array(halves[:, 0].copy()), "low": pa.array(halves[:, 1].copy())})

    lines = texts.mapInArrow(explode, "doc_id long, high long, low long")
    shared = lines.groupBy("high", "low").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first")).where(F.col("n") >= min_documents)
    dropped = (
        lines.join(shared, ["high", "low"])
        .where(~F.col("doc_id").eqNullSafe(F.col("first")))
        .groupBy(F.col("doc_id").alias("id"))
        .agg(F.flatten(F.collect_set(F.array("high", "low"))).alias("keys"))
    )

    def reassemble(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, n_lines, n_dropped = [], [], []
            for value, keys in zip(batch["text"], batch["keys"]):
                text = value.as_py() or ""
                lines = text.split("\n")
                n_lines.append(len(lines))
                if keys.is_valid:
                    raw = keys.values.to_numpy().tobytes()
                    gone = {raw[i : i + 16] for i in range(0, len(raw), 16)}
                    lines = [line for line, key in zip(lines, line_keys(text, min_chars)) if key not in gone]
                    text = "\n".join(lines)
                n_dropped.append(n_lines[-1] - len(lines))
                out.append(text)
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": pa.array(out, pa.string()), "n_lines": pa.array(n_lines, pa.int64()), "n_dropped": pa.array(n_dropped, pa.int64())})

    marked = texts.join(dropped, F.col("doc_id").eqNullSafe(F.col("id")), "left").select("doc_id", "text", "keys")
    return marked.mapInArrow(reassemble, "doc_id long, text string, n_lines long, n_dropped long")


def shared_line_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many lines each document loses to earlier documents, and a digest of what stays."""
    kept = drop_shared_lines(read_table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
