"""Whitening of embeddings: their strongest directions, scaled so that each has variance one and none goes with another.

Spark reduces the centred vectors block by block to one small triangular matrix. Its singular vectors, which are the
directions sought, come from ``bidiagonal``. The covariance itself is never formed, so small variances stay exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.llm.bidiagonal import principal_directions
from paystream.llm.stored import Steps
from paystream.sources.tables import read_table

COMPONENTS = 4
#: Embedding entries are counted in steps of 1 / STEPS, which makes sums over all rows exact.
STEPS = 256
#: Triangular blocks that a task merges into one.
MERGED = 16
#: Directions with a smaller share of the largest variance are rounding errors.
LEAST_VARIANCE = 1e-12


class Fit(NamedTuple):
    """``n`` distinct vectors with their exact sums; per component its share of the variance and its scaled direction."""

    n: int
    sums: np.ndarray
    explained: np.ndarray
    scaled: np.ndarray


def stepped(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, x: array of long) in steps, without vectors that are null or hold a null or non-finite entry."""
    entry = lambda c: c.cast("double")
    bad = F.exists("embedding", lambda c: c.isNull() | F.isnan(c) | (F.abs(entry(c)) == float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & ~bad).select("vec_id", F.transform("embedding", lambda c: F.floor(entry(c) * STEPS)).alias("x"))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["x"].flatten().to_numpy().reshape(len(batch), -1)


def _summed(rows: DataFrame, totals, kind: str) -> np.ndarray:
    """Adds up over all rows the array that ``totals`` gives for a batch."""

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(totals(_matrix(b)) for b in batches if len(b))
        if np.ndim(total):
            yield pa.record_batch({"place": np.arange(total.size), "total": total.ravel()})

    found = rows.mapInArrow(scan, f"place long, total {kind}").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    return found.sort_by("place")["total"].to_numpy()


def _triangle(store: Steps, rows: DataFrame, centre: np.ndarray) -> np.ndarray:
    """R of the QR factorisation of all centred rows: first per task, then of some blocks at a time until one is left."""
    size = len(centre)

    def merged(blocks: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
        r = None
        for block in blocks:
            r = np.linalg.qr(block if r is None else np.vstack([r, block]), mode="r")
        if r is not None:
            yield pa.record_batch({"x": pa.array([r.ravel()], pa.list_(pa.float64()))})

    def first(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return merged(_matrix(b) - centre for b in batches if len(b))

    def again(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return merged(np.array(x.as_py()).reshape(-1, size) for b in batches for x in b["x"])

    blocks = store(rows.mapInArrow(first, "x array<double>"))
    while (left := blocks.count()) > 1:
        blocks = store(blocks.repartition(-(-left // MERGED)).mapInArrow(again, "x array<double>"))
    r = np.array(blocks.first()["x"]).reshape(-1, size)
    return np.vstack([r, np.zeros((size - len(r), size))])


def fit(store: Steps, distinct: DataFrame, components: int) -> Fit:
    """Learns the strongest directions of stored rows (x), all of one length and none twice."""
    n, sums = distinct.count(), _summed(distinct, lambda x: x.sum(axis=0), "long")
    values, directions = principal_directions(_triangle(store, distinct, sums / n), components)
    strong = int((values[:components] > LEAST_VARIANCE * max(values[0], 1 / STEPS)).sum())
    return Fit(n, sums, values[:strong] / values.sum(), directions[:, :strong] / np.sqrt(values[:strong] / n))


def identity_error(distinct: DataFrame, learned: Fit) -> float:
    """Largest entry by which the covariance of the whitened rows differs from the identity."""
    k = learned.scaled.shape[1]

    def moments(x: np.ndarray) -> np.ndarray:
        w = np.column_stack([(x - learned.sums / learned.n) @ learned.scaled, np.ones(len(x))])
        return w.T @ w

    total = _summed(distinct, moments, "double").reshape(k + 1, k + 1) / learned.n
    return float(np.abs(total[:k, :k] - np.outer(total[k, :k], total[k, :k]) - np.eye(k)).max())


def project(rows: DataFrame, learned: Fit) -> DataFrame:
    """Per row (vec_id, x) and component: vec_id, component, deviation, whitened and explained.

    deviation is the exact squared distance from the mean, times n squared; null if it exceeds 64 bits.
    """
    n, sums, k = learned.n, learned.sums, len(learned.explained)
    squares = sum(int(s) ** 2 for s in sums)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = _matrix(batch)
                far = [n * n * a - 2 * n * b + squares for a, b in zip((x * x).sum(axis=1).tolist(), (x @ sums).tolist())]
                yield pa.record_batch(
                    {
                        "vec_id": batch["vec_id"].take(np.repeat(np.arange(len(x)), k)),
                        "component": np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)),
                        "deviation": pa.array([d if d < 1 << 63 else None for d in far for _ in range(k)], pa.int64()),
                        "whitened": ((x - sums / n) @ learned.scaled).ravel(),
                        "explained": np.tile(learned.explained, len(x)),
                    }
                )

    return rows.mapInArrow(scan, "vec_id long, component int, deviation long, whitened double, explained double")


def whiten(spark: SparkSession, vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Per vector and component: vec_id, component, n, deviation, whitened, explained and identity_error.

    ``vectors`` has vec_id and embedding. Rows whose embedding is null or holds a null or non-finite entry are dropped.
    Each distinct vector counts once when the ``n`` are learned from; repeated ones, and those without a vec_id, get
    their rows like all others. Components without variance, as with a single distinct vector, have no rows. Vectors of
    different lengths are whitened apart. An empty table gives no rows; further columns are ignored.
    """
    store = Steps(spark, "whitening")
    rows = store(stepped(vectors.select(F.col("vec_id").cast("long"), "embedding")))
    found = spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    for (size,) in sorted(rows.where("size(x) > 0").select(F.size("x")).distinct().collect()):
        alike = rows.where(F.size("x") == size)
        distinct = store(alike.groupBy("x").agg(F.count(F.lit(1)).alias("copies")).select("x"))
        learned = fit(store, distinct, components)
        if len(learned.explained):
            error = identity_error(distinct, learned)
            found = found.union(project(alike, learned).select("vec_id", "component", F.lit(learned.n).cast("long"), "deviation", "whitened", "explained", F.lit(error)))
    return found


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first four whitened components of the whole embeddings table."""
    return whiten(spark, read_table(spark, sf_dir, "embeddings"))
