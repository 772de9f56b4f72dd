"""Language identification with interpolated Kneser-Ney models over characters.

Spark counts the character sequences of all learning texts per language. From these counts each language gets a
smoothed model; together they lie in arrays sorted by hash, with one row of log-probabilities per sequence. A text
gets the language with the lowest cross-entropy per character. How far a cross-entropy may lie from those of the
learning texts, and how sure a lead makes, is measured on all of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.llm.folds import in_fold
from paystream.llm.words import folded, mixed, parts, points
from paystream.plans.common import work_dir
from paystream.sources.tables import read_table

ORDER = 4
#: Most sequences that a counting task holds before it passes them on.
HELD = 1 << 20
NONE = "und"
#: Steepness of the score over the lead in cross-entropy, from which the best for the learning texts is taken.
STEEPNESS = (1.0, 2.0, 4.0, 8.0, 16.0, 32.0, 64.0)
#: Standard deviations above the usual cross-entropy of a language beyond which a text is rejected.
REJECT_AT = 4.0


def sequences(rows: list[int], texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Every character with the three before it, 16 bits each, and its row. Runs of other signs count as one blank."""
    chars = folded(digits=False)[points("\n".join([*texts, ""]))]
    letters = chars > 0
    kept = np.flatnonzero(letters | np.concatenate(([False], letters[:-1])))
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) + 1 for t in texts])[kept]
    chars = chars[kept].astype(np.int64)
    grams = chars.copy()
    for back in range(1, ORDER):
        same = owner[back:] == owner[:-back]
        grams[back:] |= np.where(same, chars[:-back], 0) << (16 * back)
    return grams, np.asarray(rows, np.int64)[owner]


def count_sequences(docs: DataFrame) -> DataFrame:
    """Rows (lang, gram, n): how often each sequence occurs in all texts of a language."""

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

        def merged(lang: str) -> pa.RecordBatch:
            grams, place = np.unique(np.concatenate([g for g, _ in held[lang]]), return_inverse=True)
            n = np.bincount(place, np.concatenate([n for _, n in held[lang]])).astype(np.int64)
            held[lang] = [(grams, n)]
            return pa.record_batch({"lang": pa.array([lang] * len(grams), pa.string()), "gram": grams, "n": n})

        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), object)
            for lang in set(langs):
                for rows, texts, _ in parts(batch["text"].filter(pa.array(langs == lang))):
                    held.setdefault(lang, []).append(np.unique(sequences(rows, texts)[0], return_counts=True))
                    if sum(len(g) for g, _ in held[lang]) > HELD:
                        found = merged(lang)
                        if len(found) > HELD // 2:
                            yield found
                            del held[lang]
        for lang in [*held]:
            yield merged(lang)

    return docs.select("text", "lang").mapInArrow(scan, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def last(grams: np.ndarray, length: int) -> np.ndarray:
    """The sequences without all but their last characters."""
    return grams if length >= ORDER else grams & ((1 << 16 * length) - 1)


class Table(NamedTuple):
    """Sequences of one length, sorted by hash, with a row of values for the languages."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame) -> Table:
        """Gathers rows of a sequence and its value for each language."""
        found = rows.toArrow()
        hashes = mixed(found[0].to_numpy().view(np.uint64))
        order = np.argsort(hashes)
        values = np.empty((len(order), found.num_columns - 1), np.float32)
        for i in range(values.shape[1]):
            values[:, i] = found[i + 1].to_numpy()[order]
        return cls(hashes[order], values)

    def find(self, grams: np.ndarray) -> np.ndarray:
        """Places of the sequences, -1 for those that aren't there."""
        hashes = mixed(grams.view(np.uint64))
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at, -1)


class Model(NamedTuple):
    """Log-probabilities by sequence length and what a context that was seen leaves to shorter ones.

    ``directory`` gives the place of a longest sequence by the leading bits of its hash, of the last one if several share
    them; it has more than one entry for each sequence.
    """

    languages: list[str]
    scores: list[Table]
    left: list[Table]
    directory: np.ndarray

    def entropies(self, grams: np.ndarray) -> np.ndarray:
        """Minus the log-probability of each sequence's last character, per language."""
        top, hashes = self.scores[-1], mixed(grams.view(np.uint64))
        at = self.directory[hashes >> np.uint64(65 - len(self.directory).bit_length())]
        other = np.flatnonzero((at >= 0) & (top.hashes[at] != hashes))
        at[other] = top.find(grams[other])
        out = top.values[at]
        rest = np.flatnonzero(at < 0)
        out[rest] = 0
        for length in range(ORDER - 1, -1, -1):
            if not len(rest):
                break
            tail = last(grams[rest], length + 1)
            context = self.left[length].find(tail >> 16)
            out[rest] += np.where(context[:, None] >= 0, self.left[length].values[context], 0)
            if not length:
                out[rest] += self.scores[0].values[0]
                break
            shorter = last(tail, length)
            at = self.scores[length].find(shorter)
            out[rest[at >= 0]] += self.scores[length].values[at[at >= 0]]
            rest = rest[at < 0]
        return -out


def smooth(spark: SparkSession, counted: DataFrame, languages: list[str]) -> Model:
    """Interpolated Kneser-Ney: longest sequences by count, shorter ones by how many characters precede them.

    Spark counts and computes for all ``counted`` rows (lang, gram, n); only the finished values are gathered.
    """
    store, every = work_dir(spark, "language-model"), range(len(languages))

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{store}/{name}")
        return spark.read.parquet(f"{store}/{name}")

    def ending(length: int) -> Column:
        return F.col("gram").bitwiseAND(F.lit((1 << 16 * length) - 1).cast("long"))

    def logs(rows: DataFrame, key: str, value: str) -> DataFrame:
        return rows.select(key, *[F.log(f"{value}{i}").cast("float") for i in every])

    counts = [F.sum(F.when(F.col("lang") == name, F.col("n")).otherwise(0)).alias(f"n{i}") for i, name in enumerate(languages)]
    levels = [stored(counted.groupBy("gram").agg(*counts), f"counts-{ORDER}")]
    for length in range(ORDER - 1, 0, -1):
        preceded = [F.count_if(F.col(f"n{i}") > 0).alias(f"n{i}") for i in every]
        levels.insert(0, stored(levels[0].groupBy(ending(length).alias("gram")).agg(*preceded), f"counts-{length}"))
    uniform = 1 / (levels[0].count() + 1)
    scores, left = [Table(np.zeros(1, np.uint64), np.full((1, len(languages)), np.log(uniform), np.float32))], []
    lower = None
    for length, level in enumerate(levels, 1):
        rare = level.agg(*[F.count_if(F.col(f"n{i}") == times) for times in (1, 2) for i in every]).first()
        once, twice = np.array(rare, float).reshape(2, -1)
        discount = np.where(once > 0, once / np.maximum(once + 2 * twice, 1), 0.5).clip(0.05, 0.95).tolist()
        level = level.withColumn("context", F.shiftright("gram", 16))
        total = [F.sum(f"n{i}").alias(f"total{i}") for i in every]
        share = [F.when(F.sum(f"n{i}") > 0, discount[i] * F.count_if(F.col(f"n{i}") > 0) / F.sum(f"n{i}")).otherwise(1.0).alias(f"share{i}") for i in every]
        contexts = stored(level.groupBy("context").agg(*total, *share), f"contexts-{length}")
        rows = level.join(contexts, "context")
        if lower is None:
            rows = rows.withColumns({f"lower{i}": F.lit(uniform) for i in every})
        else:
            shorter = lower.select(F.col("gram").alias("tail"), *[F.col(f"chance{i}").alias(f"lower{i}") for i in every])
            rows = rows.withColumn("tail", ending(length - 1)).join(shorter, "tail")
        chance = [
            (F.greatest(F.col(f"n{i}") - discount[i], F.lit(0.0)) / F.greatest(f"total{i}", F.lit(1)) + F.col(f"share{i}") * F.col(f"lower{i}")).alias(f"chance{i}")
            for i in every
        ]
        lower = stored(rows.select("gram", *chance), f"chances-{length}")
        scores.append(Table.of(logs(lower, "gram", "chance")))
        left.append(Table.of(logs(contexts, "context", "share")))
    hashes = scores[-1].hashes
    bits = len(hashes).bit_length() + 1
    directory = np.full(1 << bits, -1, np.int64 if bits > 31 else np.int32)
    directory[hashes >> np.uint64(64 - bits)] = np.arange(len(hashes))
    return Model(languages, scores, left, directory)


def learn(spark: SparkSession, docs: DataFrame) -> Model | None:
    """The model of all rows (text, lang) with a language; None if no letter was seen."""
    path = f"{work_dir(spark, 'language-counts')}/counts"
    count_sequences(docs.where("lang is not null")).write.parquet(path)
    counted = spark.read.parquet(path)
    languages = sorted(row.lang for row in counted.select("lang").distinct().collect())
    return smooth(spark, counted, languages) if languages else None


def cross_entropies(spark: SparkSession, docs: DataFrame, model: Model) -> DataFrame:
    """Adds ``entropy``, an average per character for each language, null for a text without letters."""
    shared = spark.sparkContext.broadcast(model)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            total, letters = np.zeros((len(batch), len(model.languages))), np.zeros(len(batch))
            for rows, texts, _ in parts(batch["text"]):
                grams, row = sequences(rows, texts)
                if len(grams):
                    first = np.flatnonzero(np.concatenate(([True], row[1:] != row[:-1])))
                    np.add.at(total, row[first], np.add.reduceat(model.entropies(grams), first, axis=0, dtype=np.float64))
                    np.add.at(letters, row[first], np.diff(np.append(first, len(row))))
            mean = [t if n else None for t, n in zip((total / np.maximum(letters, 1)[:, None]).tolist(), letters)]
            others = [n for n in batch.schema.names if n != "text"]
            yield pa.record_batch([*(batch[n] for n in others), pa.array(mean, pa.list_(pa.float64()))], names=[*others, "entropy"])

    schema = ", ".join(f"`{name}` {kind}" for name, kind in docs.dtypes if name != "text")
    return docs.mapInArrow(scan, f"{schema}, entropy array<double>")


def identify(spark: SparkSession, docs: DataFrame, learning) -> DataFrame:
    """Per row of ``docs`` (doc_id, text, lang): doc_id, lang_pred, score and rejected.

    ``learning`` is a condition that chooses the rows to learn from; of those, rows with a language count. lang_pred is
    the language with the lowest cross-entropy, the first by name in a tie; ``score`` (0 to 1) says how clearly it
    leads, and ``rejected`` marks texts that fit none of the languages. Null or empty texts and those without letters
    get ``und``, score 0 and are rejected, as is everything if nothing could be learned. Repeated rows are scored
    alike; an empty table gives no rows; further columns are ignored.
    """
    rows = docs.select("doc_id", "text", F.when(learning, F.col("lang")).alias("lang"))
    model = learn(spark, rows)
    if model is None:
        return docs.select("doc_id", F.lit(NONE).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    path = f"{work_dir(spark, 'language-id')}/entropies"
    cross_entropies(spark, rows, model).write.parquet(path)
    scored = spark.read.parquet(path).withColumn("best", F.array_min("entropy"))
    names = F.array(*map(F.lit, model.languages))

    def lead(steepness: float, entropy="best"):
        """Share of one language when the others are weighted by how much worse they fit."""
        return 1 / F.aggregate("entropy", F.lit(0.0), lambda total, e: total + F.exp(F.least(steepness * (F.col(entropy) - e), F.lit(50.0))))

    known = scored.where("lang is not null and entropy is not null").withColumn("own", F.element_at("entropy", F.array_position(names, F.col("lang")).cast("int")))
    loss = known.agg(*[F.avg(-F.log(lead(s, "own"))).alias(str(i)) for i, s in enumerate(STEEPNESS)]).first()
    steepness = STEEPNESS[min(range(len(STEEPNESS)), key=lambda i: loss[i])]
    usual = {r["lang"]: r["m"] + REJECT_AT * r["s"] for r in known.groupBy("lang").agg(F.avg("own").alias("m"), F.stddev_pop("own").alias("s")).collect()}
    limits = F.array(*[F.lit(float(usual.get(name, np.inf))) for name in model.languages])
    at = F.coalesce(F.array_position("entropy", F.col("best")).cast("int"), F.lit(1))
    told = F.col("entropy").isNotNull()
    return scored.select(
        "doc_id",
        F.when(told, F.element_at(names, at)).otherwise(NONE).alias("lang_pred"),
        F.when(told, lead(steepness)).otherwise(0.0).alias("score"),
        F.when(told, F.col("best") > F.element_at(limits, at)).otherwise(True).alias("rejected"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of those with a known one."""
    held_out = in_fold(F.col("doc_id"), 5, 0)
    found = identify(spark, read_table(spark, sf_dir, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
