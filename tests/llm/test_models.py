"""Classifiers on held-out documents, the smoothing of the language models, and their results for odd rows."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from paystream.llm import language_id, quality, toxicity
from paystream.sources.tables import read_table


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def held_out(spark, folder, scores, label):
    labels = read_table(spark, folder, "labels").where(F.col(label).isNotNull())
    rows = scores.where("held_out").join(labels, "doc_id").select("score", "predicted", F.col(label).alias("label")).toPandas()
    return rows, (rows["label"] == rows["predicted"]).mean()


def test_quality_of_held_out_documents(spark, folder):
    rows, accuracy = held_out(spark, folder, quality.document_quality(spark, folder), "quality")
    assert accuracy > 0.95
    assert rows["score"].between(0, 1).all()


def test_each_row_is_rejected_by_its_own_text(spark):
    # made-up good and bad texts; the last rows have no id or share one
    good, bad = "the miller told a long story about number {}", "click buy cheap win now {} click buy"
    rows = [(i, (good if i % 2 else bad).format(i)) for i in range(200)]
    odd = [(None, good.format("x")), (None, bad.format("x")), (900, good.format("y")), (900, bad.format("y"))]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    kept = quality.good_documents(spark, docs, labels)
    assert kept.columns == docs.columns
    assert {(row.doc_id, row.text) for row in kept.collect()} == {row for row in rows + odd if row[1].startswith("the")}


def test_toxicity_of_held_out_documents(spark, folder):
    scores = toxicity.document_toxicity(spark, folder)
    rows, accuracy = held_out(spark, folder, scores, "toxic")
    assert accuracy > 0.9
    assert rows.loc[rows["label"] == 0, "predicted"].mean() < 0.05


def test_toxic_spans_name_the_offending_words(spark):
    # made-up documents; "vexling" stands for an insult
    clean = [(i, f"you are such a good number {i} said the miller") for i in range(60)]
    toxic = [(100 + i, f"you are such a vexling number {i} said the miller") for i in range(60)]
    docs = spark.createDataFrame([*clean, *toxic, (500, None), (501, "")], "doc_id long, text string")
    labels = docs.select("doc_id", F.when(F.col("doc_id").between(100, 499), 1).when(F.col("doc_id") < 100, 0).alias("toxic"))
    found = {row.doc_id: row for row in toxicity.score_toxicity(spark, docs, labels, F.lit(True)).collect()}
    assert found[130].score > 0.5 > found[30].score
    assert found[500].score == found[501].score < 0.5
    assert any(dict(toxic)[130][span.start : span.stop].find("vexling") >= 0 for span in found[130].spans)


def test_toxicity_of_words_in_long_chains():
    # random made-up weights; neighbours count much, so that the cuts of a chain would show
    rng = np.random.default_rng(3)
    row, change = np.repeat([0, 1, 3, 4], [1, 700, 64, 130]), np.array([0.0, -6.0, -5.0, 0.5])
    emission = rng.normal(0, 1, len(row)).astype(np.float32)
    found, changes = toxicity.marginals(emission, toxicity.linked(row), change)
    weights, total = np.exp(change).reshape(2, 2), np.zeros((2, 2))
    for doc in np.unique(row):
        own = np.exp(np.stack([0 * emission[row == doc], emission[row == doc]], axis=1).astype(float))
        ahead, behind = [own[0] / own[0].sum()], [np.ones(2)]
        for word in own[1:]:
            ahead.append(ahead[-1] @ weights * word)
            ahead[-1] /= ahead[-1].sum()
        for word in own[:0:-1]:
            behind.append(weights @ (word * behind[-1]))
            behind[-1] /= behind[-1].sum()
        both = np.array(ahead) * np.array(behind[::-1])
        assert np.allclose(found[row == doc], both[:, 1] / both.sum(axis=1), atol=1e-3)
        for before, word, after in zip(ahead, own[1:], behind[-2::-1]):
            joint = before[:, None] * weights * word * after
            total += joint / joint.sum()
    assert np.allclose(changes, total.ravel(), rtol=1e-2, atol=0.05)


def test_language_of_held_out_documents(spark, folder):
    found = language_id.document_languages(spark, folder)
    rows = found.where("held_out").join(read_table(spark, folder, "documents"), "doc_id").select("lang", "lang_pred").toPandas()
    assert (rows["lang"] == rows["lang_pred"]).mean() > 0.97


def test_languages_of_odd_texts(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "le chat et le chien", "fr"), (3, "the dog and the chair", None), (4, None, "en"), (5, " 12 !?", None), (None, "le chien", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("clash"))
    found = {row.doc_id: row.lang_pred for row in language_id.identify(spark, docs, F.lit(True)).collect()}
    assert found == {1: "en", 2: "fr", 3: "en", 4: "und", 5: "und", None: "fr"}
    assert {row.lang_pred for row in language_id.identify(spark, docs, F.lit(False)).collect()} == {"und"}


def test_every_sequence_is_counted_and_found(spark):
    # random made-up signs, so that nearly every sequence is a new one
    rng = np.random.default_rng(5)
    texts = ["".join(map(chr, rng.integers(0x4E00, 0x9000, 30_000))) for _ in range(3)]
    docs = spark.createDataFrame([(texts[0], "zh"), (texts[1], "zh"), (texts[2], "ja"), (texts[0][:9_000], "ja")], "text string, lang string")
    expected = Counter()
    for text, lang in docs.collect():
        expected.update((lang, gram) for gram in language_id.sequences([0], [text])[0].tolist())
    counted = language_id.count_sequences(docs)
    assert {(row.lang, row.gram): row.n for row in counted.collect()} == expected
    model = language_id.learn(spark, docs)
    grams = np.unique([gram for _, gram in expected])
    assert len(model.scores[-1].hashes) == len(grams)
    assert (model.scores[-1].find(grams) >= 0).all()
    known = np.array([[(lang, gram) in expected for lang in model.languages] for gram in grams.tolist()])
    entropies = model.entropies(grams)
    assert entropies[known].max() < entropies[~known].min()


def test_smoothed_chances_add_up_to_one(spark):
    text = "banana bandana and an ananas band"
    grams, _ = language_id.sequences([0], [text])
    unique, n = np.unique(grams, return_counts=True)
    counted = spark.createDataFrame([("xx", *row) for row in zip(unique.tolist(), n.tolist())], "lang string, gram long, n long")
    model = language_id.smooth(spark, counted, ["xx"])
    symbols = np.append(np.unique(grams & 0xFFFF), ord("z"))
    for context in ("ana", "nab", "zzz", "d a"):
        packed = 0
        for char in context:
            packed = packed << 16 | (0 if char == " " else ord(char))
        assert np.exp(-model.entropies((packed << 16) | symbols)).sum() == pytest.approx(1, abs=1e-3)


def test_models_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.score_quality(spark, docs, labels, F.lit(True)).count() == 2
    assert toxicity.score_toxicity(spark, docs, labels, F.lit(True)).count() == 2
    assert quality.score_quality(spark, docs.where("false"), labels, F.lit(True)).count() == 0
