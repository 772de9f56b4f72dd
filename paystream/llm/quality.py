"""Document quality from attention over passages, learned from labels of whole documents.

Every passage of a text is encoded by its byte sequences. A gated attention weighs the encoded passages, and their
weighted mean gives the document's score, so a few telling passages can decide about a long text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.llm.folds import in_fold
from paystream.llm.labelled import adam, labelled_sample, sigmoid
from paystream.llm.row_keys import ROW_KEY, with_row_key
from paystream.llm.words import parts
from paystream.sources.tables import read_table

PASSAGE_BYTES = 1_024
#: Hash buckets for runs of three and of eight bytes; sizes of the encoder and the attention.
BUCKETS, RUNS, HIDDEN, GATE = 256, 2_048, 24, 12
#: Labelled documents of either kind to learn from, at most.
PER_LABEL = 3_000
KEEP_FROM = 0.3


def encode_passages(rows: list[int], texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A vector per passage and its row.

    A vector holds how often hashed runs of three bytes occur, as square roots of shares, how few of the runs of eight
    bytes are new, and how full the passage is. An empty text has one passage of zeros.
    """
    data = [text.encode("utf-8", "surrogatepass") for text in texts]
    counts = np.array([max(1, -(-len(d) // PASSAGE_BYTES)) for d in data])
    chars = np.frombuffer(b"".join(data) + bytes(7), np.uint8).astype(np.int32)
    three = chars[:-2] * 7919 + chars[1:-1] * 104729 + chars[2:] * 1299709
    eight = (three[:-5] * 31 + three[3:-2] * 1009 + three[5:] * 100003) >> 7 & RUNS - 1
    grams = three[:-5] >> 4 & BUCKETS - 1
    sizes = np.array([len(d) for d in data])
    within = np.arange(len(grams)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    passage = np.repeat(np.cumsum(counts) - counts, sizes) + within // PASSAGE_BYTES
    table = np.bincount(passage * BUCKETS + grams, minlength=counts.sum() * BUCKETS).reshape(-1, BUCKETS)
    length = table.sum(axis=1, keepdims=True)
    seen = np.zeros(counts.sum() * RUNS, bool)
    seen[passage * RUNS + eight] = True
    usual = RUNS * -np.expm1(-length / RUNS)
    old = 1 - seen.reshape(-1, RUNS).sum(axis=1, keepdims=True) / np.maximum(usual, 1)
    vectors = np.hstack([np.sqrt(table / np.maximum(length, 1)), 2 * old, length / PASSAGE_BYTES])
    return vectors.astype(np.float32), np.repeat(np.asarray(rows), counts)


class Network(NamedTuple):
    """Encoder, attention with its gate, and the classifier over the weighted passage vector."""

    encoder: np.ndarray
    bias: np.ndarray
    attention: np.ndarray
    gate: np.ndarray
    weigh: np.ndarray
    out: np.ndarray
    shift: np.ndarray

    def passages(self, vectors: np.ndarray) -> tuple[np.ndarray, ...]:
        """Encoded passages, both halves of the gated attention, and the attention's logits."""
        hidden = np.tanh(vectors @ self.encoder + self.bias)
        tanh, gate = np.tanh(hidden @ self.attention), sigmoid(hidden @ self.gate)
        return hidden, tanh, gate, (tanh * gate) @ self.weigh


def pooled(hidden: np.ndarray, logits: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Attention weights within each document, whose passages begin at ``first``, and the weighted means."""
    size = np.diff(np.append(first, len(logits)))
    weights = np.exp(logits - np.repeat(np.maximum.reduceat(logits, first), size))
    weights /= np.repeat(np.add.reduceat(weights, first), size)
    return weights, np.add.reduceat(hidden * weights[:, None], first, axis=0)


def fit(texts: list[str], labels: np.ndarray, steps: int = 150) -> Network:
    """Learns all weights together from document labels, both labels counting alike."""
    vectors, row = (np.concatenate(x) for x in zip(*[encode_passages(r, t) for r, t, _ in parts(pa.array(texts, pa.string()))]))
    order = np.argsort(row, kind="stable")
    vectors, row = vectors[order], row[order]
    first = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
    size = np.diff(np.append(first, len(row)))
    rng = np.random.default_rng(7)
    start = [rng.normal(0, n**-0.5, (n, m)) for n, m in ((BUCKETS + 2, HIDDEN), (HIDDEN, GATE), (HIDDEN, GATE))]
    weights = [start[0] * 4, np.zeros(HIDDEN), start[1], start[2], rng.normal(0, 0.3, GATE), rng.normal(0, 0.3, HIDDEN), np.zeros(1)]
    balance = np.where(labels > 0, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9)) / len(labels)

    def gradients(weights):
        net = Network(*weights)
        hidden, tanh, gate, logits = net.passages(vectors)
        share, mean = pooled(hidden, logits, first)
        error = (sigmoid(mean @ net.out + net.shift) - labels) * balance
        d_mean = np.repeat(error[:, None] * net.out, size, axis=0)
        pull = (d_mean * hidden).sum(axis=1)
        d_logit = share * (pull - np.repeat(np.add.reduceat(share * pull, first), size))
        d_tanh = d_logit[:, None] * net.weigh * gate * (1 - tanh**2)
        d_gate = d_logit[:, None] * net.weigh * tanh * gate * (1 - gate)
        d_hidden = (d_mean * share[:, None] + d_tanh @ net.attention.T + d_gate @ net.gate.T) * (1 - hidden**2)
        found = [vectors.T @ d_hidden.astype(np.float32), d_hidden.sum(axis=0), hidden.T @ d_tanh, hidden.T @ d_gate, (tanh * gate).T @ d_logit, mean.T @ error, error.sum(keepdims=True)]
        return [g + 1e-5 * w for g, w in zip(found, weights)]

    return Network(*[w.astype(np.float32) for w in adam(weights, gradients, steps, 0.02)])


def score_quality(spark: SparkSession, docs: DataFrame, labels: DataFrame, learning: Column, per_label: int = PER_LABEL) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id and score, 0 to 1, higher where quality label 1 is likelier.

    ``labels`` has doc_id and quality (0 or 1); ``learning`` is a condition on doc_id for labels that may be used, of
    which at most ``per_label`` of either kind are. Null and empty texts are scored as one empty passage. If one kind
    of label is missing, every score is the other kind. Repeated rows are scored alike; an empty table gives no rows;
    further columns are ignored.
    """
    return _scores(spark, docs.withColumn("doc_id", F.col("doc_id").cast("long")), labels, learning, per_label, "doc_id")


def _scores(spark: SparkSession, docs: DataFrame, labels: DataFrame, learning: Column, per_label: int, key: str) -> DataFrame:
    """The scores of the rows named by the column ``key``."""
    texts, known, _ = labelled_sample(docs, labels, "quality", learning, per_label)
    if not len(known) or known.min() == known.max():
        return docs.select(key, F.lit(float(known[0]) if len(known) else 1.0).alias("score"))
    shared = spark.sparkContext.broadcast(fit(texts, known))

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value
        for batch in batches:
            done = []
            for rows, texts, _ in parts(batch["text"]):
                vectors, row = encode_passages(rows, texts)
                hidden, _, _, logits = net.passages(vectors)
                done.append((hidden, logits, row))
            if done:
                hidden, logits, row = (np.concatenate(x) for x in zip(*done))
                _, mean = pooled(hidden, logits, np.flatnonzero(np.append(True, row[1:] != row[:-1])))
                yield pa.record_batch({key: batch[key], "score": pa.array(sigmoid(mean @ net.out + net.shift).astype(float))})

    return docs.select(key, "text").mapInArrow(scan, f"{key} {docs.schema[key].dataType.simpleString()}, score double")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    held_out = in_fold(F.col("doc_id"), 5, 0)
    scores = score_quality(spark, read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))


def good_documents(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not rejected, with all their columns, each row judged by its own text."""
    keyed = with_row_key(spark, docs)
    scores = _scores(spark, keyed, labels, ~in_fold(F.col("doc_id"), 5, 0), PER_LABEL, ROW_KEY)
    return keyed.join(scores.where(F.col("score") < KEEP_FROM).select(ROW_KEY), ROW_KEY, "left_anti").drop(ROW_KEY)
