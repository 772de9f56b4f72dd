"""A bounded sample of labelled documents to fit a classifier on."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most characters of a text that are learned from; of longer ones PASSAGES passages from beginning to end.
MAX_CHARS, PASSAGES = 100_000, 20


def _excerpt(text: Column) -> Column:
    """The text, or passages at even distances if it is long."""
    size = MAX_CHARS // PASSAGES
    starts = [F.floor((F.length(text) - size) * k / (PASSAGES - 1)).cast("int") + 1 for k in range(PASSAGES)]
    return F.when(F.length(text) <= MAX_CHARS, text).otherwise(F.concat_ws("\n", *[F.substring(text, start, F.lit(size)) for start in starts]))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learning: Column, per_label: int) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Texts, their labels (0 or 1) and how many labelled documents each stands for.

    At most ``per_label`` texts of either label are drawn, by a hash of their doc_id. Very long texts are shortened to
    passages spread over them.

    ``learning`` is a condition on doc_id for the rows that may be used. Rows without a label or text are left out.
    """
    draw = [F.xxhash64("doc_id"), F.col("doc_id")]
    known = labels.where(learning).select("doc_id", F.col(label).cast("int").alias("label")).dropDuplicates(["doc_id"])
    chosen = reduce(DataFrame.union, [known.where(F.col("label") == value).orderBy(*draw).limit(per_label) for value in (0, 1)])
    texts = docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(chosen, "doc_id")
    rows = texts.select("doc_id", _excerpt(F.col("text")).alias("text"), "label").toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")])
    found = rows["label"].to_numpy()
    totals = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    stands_for = np.array([totals[value] / (found == value).sum() for value in found.tolist()])
    return rows["text"].to_pylist(), found.astype(float), stands_for


def adam(weights: list[np.ndarray], gradients, steps: int, rate: float) -> list[np.ndarray]:
    """Minimises a loss by its gradients, which ``gradients`` gives for a list of weights."""
    first, second = ([np.zeros_like(w) for w in weights] for _ in range(2))
    for step in range(1, steps + 1):
        for k, g in enumerate(gradients(weights)):
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g * g
            weights[k] = weights[k] - rate * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return weights


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))
