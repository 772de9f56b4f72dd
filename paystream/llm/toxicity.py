"""Toxic spans from a linear-chain conditional random field over words, and document scores from them.

Labels exist for documents only. Telltale features of toxic documents (whole words or word beginnings that clean
documents lack) are picked so that few of them explain all toxic documents; words with such a feature are the labelled
tokens. The field learns from these how words and their neighbours mark toxic spans. Forward and backward passes give
each word's probability, from which come a document's score and its spans.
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
from paystream.llm.words import Words, parts, split_words
from paystream.sources.tables import read_table

PREFIXES = (3, 4, 5, 6)
WEIGHT_BITS = 18
#: Words of a chain that are worked through side by side with those of other links, and the change in what one link
#: tells the next that no longer matters.
LINK, SETTLED = 64, 1e-4
PER_LABEL = 2_000
TOXIC_FROM = 0.3
#: How often as usual in clean documents a feature must occur in toxic ones before it tells anything.
CHANCE = 3.0


def features(words: Words) -> np.ndarray:
    """Weight numbers for each word: itself and its beginnings."""
    return (np.vstack([words.hashes, words.prefixes]) >> np.uint64(64 - WEIGHT_BITS)).astype(np.int32)


def emissions(weights: np.ndarray, found: np.ndarray) -> np.ndarray:
    """What each word's own features say for the toxic state."""
    return sum(weights[numbers] for numbers in found)


def telltales(found: np.ndarray, doc: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Marks the features that explain the toxic documents, the most common first.

    A document is explained once it holds a chosen feature. Chance words of a few documents, or of many copies of one,
    are thus never chosen when a common feature explains these documents.
    """
    size = 1 << WEIGHT_BITS
    clean = np.zeros(size)
    for side in (False, True):
        owner, feature = np.divmod(np.unique(np.concatenate([row[mask] + doc[mask] * size for row in found for mask in [toxic[doc] == side]])), size)
        if not side:
            clean = np.bincount(feature, minlength=size) * (CHANCE * toxic.sum() / max((~toxic).sum(), 1))
    chosen, least = np.zeros(size, bool), max(4, toxic.sum() // 100)
    while len(feature):
        counts = np.bincount(feature, minlength=size) - clean
        best = int(counts.argmax())
        if counts[best] < least:
            break
        chosen[best] = True
        open_docs = np.ones(len(toxic), bool)
        open_docs[owner[feature == best]] = False
        owner, feature = owner[open_docs[owner]], feature[open_docs[owner]]
    return chosen


class Field(NamedTuple):
    """Weights of features and of a word's neighbours for the toxic state, of state changes, and of the score."""

    words: np.ndarray
    change: np.ndarray
    score: np.ndarray


class Links(NamedTuple):
    """Documents' chains of words cut into links: each word's link and place there, and which links go on from the last."""

    link: np.ndarray
    place: np.ndarray
    goes_on: np.ndarray


def linked(row: np.ndarray) -> Links:
    """Cuts the words of each document, one chain, into links."""
    first = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
    place = np.arange(len(row)) - np.repeat(first, np.diff(np.append(first, len(row))))
    starts = place % LINK == 0
    return Links(np.cumsum(starts) - 1, place % LINK, place[starts] > 0)


def marginals(emission: np.ndarray, links: Links, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of the toxic state for each word, and how often each of the four state changes is to be expected.

    ``change`` holds log-weights of the changes clean-clean, clean-toxic, toxic-clean and toxic-toxic. Links are worked
    through again with what their neighbours tell them until that has settled, so where a chain is cut doesn't matter.
    """
    link, place, goes_on = links
    n = len(goes_on)
    table, there = np.zeros((LINK, n), np.float32), np.zeros((LINK, n), bool)
    table[place, link], there[place, link] = emission, True
    cc, ct, tc, tt = change.astype(np.float32)
    follows = np.append(goes_on[1:], False)

    # with two states it is enough to carry the log-odds of toxic over clean
    def onward(odds):
        return np.logaddexp(ct, tt + odds) - np.logaddexp(cc, tc + odds)

    def backward(odds):
        return np.logaddexp(tc, tt + odds) - np.logaddexp(cc, ct + odds)

    ahead, told, open_links = np.empty_like(table), np.zeros(n, np.float32), np.arange(n)
    while len(open_links):
        part = table[:, open_links]
        part[0] += told[open_links]
        for i in range(1, LINK):
            part[i] += onward(part[i - 1])
        ahead[:, open_links] = part
        news = np.where(goes_on, onward(np.roll(ahead[-1], 1)), 0)
        open_links, told = np.flatnonzero(np.abs(news - told) > SETTLED), news
    behind, heard, open_links = np.empty_like(table), np.zeros(n, np.float32), np.arange(n)
    while len(open_links):
        own, held, part = table[:, open_links], there[:, open_links], np.empty((LINK, len(open_links)), np.float32)
        part[-1] = heard[open_links]
        for i in range(LINK - 2, -1, -1):
            part[i] = np.where(held[i + 1], backward(own[i + 1] + part[i + 1]), 0)
        behind[:, open_links] = part
        news = np.where(follows, backward(np.roll(table[0] + behind[0], -1)), 0)
        open_links, heard = np.flatnonzero(np.abs(news - heard) > SETTLED), news
    toxic = sigmoid(ahead + behind)
    before, nxt = np.vstack([np.roll(ahead[-1], 1), ahead[:-1]]), table + behind
    joint = np.stack([cc + 0 * nxt, ct + nxt, tc + before, tt + before + nxt])
    joint = np.exp(joint - joint.max(axis=0))
    joint = np.where(np.vstack([goes_on, there[1:]]), joint / joint.sum(axis=0), 0)
    return toxic[place, link], joint.reshape(4, -1).sum(axis=1)


def summary(toxic: np.ndarray, row: np.ndarray, n: int) -> np.ndarray:
    """Per document the highest probability of a word and the expected number of toxic words."""
    out = np.zeros((n, 2))
    np.maximum.at(out[:, 0], row, toxic)
    out[:, 1] = np.bincount(row, np.where(toxic > 0.1, toxic, 0), minlength=n)
    return out


def evidence(about: np.ndarray) -> np.ndarray:
    """Summaries of documents on the scales that their score is linear in."""
    highest = about[:, 0].clip(0.001, 0.999)
    return np.column_stack([np.log(highest / (1 - highest)) / 3, np.log1p(about[:, 1]), np.ones(len(about))])


def fit(texts: list[str], labels: np.ndarray, stands_for: np.ndarray, steps: int = 30) -> Field:
    """Learns the field from the words marked by telltale features, then the score from the documents' labels."""
    found, rows = [], []
    for part_rows, part_texts, _ in parts(pa.array(texts, pa.string())):
        words = split_words(part_rows, part_texts, PREFIXES)
        found.append(features(words))
        rows.append(words.row)
    found, row = np.hstack(found), np.concatenate(rows)
    if not len(row):
        return Field(np.zeros(1 << WEIGHT_BITS, np.float32), np.zeros(4), np.zeros(3))
    telltale = telltales(found, row, labels > 0)
    marked = np.any([telltale[numbers] for numbers in found], axis=0)
    state = (marked & (labels[row] > 0)).astype(np.float32)
    links = linked(row)
    follows = 1 + np.flatnonzero(row[1:] == row[:-1])
    kinds = (2 * state[follows - 1] + state[follows]).astype(int)
    seen = np.bincount(kinds, minlength=4).astype(float)

    def gradients(weights):
        words, change = weights
        toxic, changes = marginals(emissions(words, found), links, change)
        error = sum(np.bincount(numbers, toxic - state, minlength=len(words)) for numbers in found)
        return [error + 0.01 * words, changes - seen]

    weights = adam([np.full(1 << WEIGHT_BITS, -0.5), np.log((seen + 1) / (seen + 1).reshape(2, 2).sum(axis=1).repeat(2))], gradients, steps, 0.25)
    toxic, _ = marginals(emissions(weights[0], found), links, weights[1])
    known = evidence(summary(toxic, row, len(texts)))

    def slope(weights):
        return [known.T @ ((sigmoid(known @ weights[0]) - labels) * stands_for) / stands_for.sum() + 1e-4 * weights[0]]

    return Field(weights[0].astype(np.float32), weights[1], adam([np.zeros(3)], slope, 400, 0.1)[0])


def _spans(toxic: np.ndarray, words: Words, offsets: list[int], rows: list[int]) -> Iterator[tuple[int, dict]]:
    """Runs of words that are toxic rather than not, as (row, span in characters)."""
    hot = np.flatnonzero(toxic >= 0.5)
    for run in np.split(hot, np.flatnonzero((np.diff(hot) > 1) | (np.diff(words.row[hot]) > 0)) + 1):
        if len(run):
            part = int(words.row[run[0]])
            at = offsets[part]
            yield rows[part], {"start": at + int(words.start[run[0]]), "stop": at + int(words.end[run[-1]]), "toxic": float(toxic[run].max())}


def score_toxicity(spark: SparkSession, docs: DataFrame, labels: DataFrame, learning: Column, per_label: int = PER_LABEL) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, score (0 to 1, higher where toxic label 1 is likelier) and spans.

    Spans have start and stop in characters and the highest probability of their words. ``labels`` has doc_id and toxic
    (0 or 1); ``learning`` is a condition on doc_id for labels that may be used, of which at most ``per_label`` of either
    kind are. Null, empty and wordless texts have no spans and the score of a clean text. If one kind of label is
    missing, every score is the other kind. Repeated rows are scored alike; an empty table gives no rows; further columns
    are ignored.
    """
    texts, known, stands_for = labelled_sample(docs, labels, "toxic", learning, per_label)
    if not len(known) or known.min() == known.max():
        spans = F.array().cast("array<struct<start:bigint,stop:bigint,toxic:double>>")
        return docs.select("doc_id", F.lit(float(known[0]) if len(known) else 0.0).alias("score"), spans.alias("spans"))
    shared = spark.sparkContext.broadcast(fit(texts, known, stands_for))
    kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("toxic", pa.float64())]))

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = shared.value
        for batch in batches:
            about, spans = np.zeros((len(batch), 2)), [[] for _ in range(len(batch))]
            for rows, texts, offsets in parts(batch["text"]):
                words = split_words(list(range(len(rows))), texts, PREFIXES)
                if not len(words.row):
                    continue
                toxic, _ = marginals(emissions(field.words, features(words)), linked(words.row), field.change)
                own = summary(toxic, words.row, len(rows))
                np.maximum.at(about[:, 0], rows, own[:, 0])
                np.add.at(about[:, 1], rows, own[:, 1])
                for row, span in _spans(toxic, words, offsets, rows):
                    spans[row].append(span)
            score = sigmoid(evidence(about) @ field.score)
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": pa.array(score), "spans": pa.array(spans, kind)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, "doc_id long, score double, spans array<struct<start:bigint,stop:bigint,toxic:double>>")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document with the offending spans, learned from three quarters of the labels."""
    held_out = in_fold(F.col("doc_id"), 4, 2)
    scores = score_toxicity(spark, read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "spans")
