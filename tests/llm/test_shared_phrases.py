"""Benchmark items with a common opening, equal items, and labelled texts of any length. All texts are invented."""

import random

from pyspark.sql import functions as F

from paystream.llm import decontaminate
from paystream.llm.labelled import MAX_CHARS, labelled_sample

RNG = random.Random(9)
WORDS = ["".join(RNG.choices("abcdefghij", k=6)) for _ in range(900)]


def test_shared_openings_mark_no_document(spark):
    opening = WORDS[:15]
    items = [(n, " ".join(opening + WORDS[20 + 20 * n : 40 + 20 * n])) for n in range(30)] + [(99, " ".join(opening + WORDS[20:40]).upper())]
    near = WORDS[700:730]
    items += [(200 + n, " ".join(near[:10] + [f"changed{n}"] + near[11:])) for n in range(4)]
    docs = [
        (1, " ".join(WORDS[800:840] + opening + WORDS[840:860])),
        (2, " ".join(WORDS[800:820]) + " " + items[3][1]),
        (3, " ".join(WORDS[800:820]) + " " + items[0][1]),
        (4, " ".join(WORDS[800:820] + WORDS[102:118] + WORDS[820:840])),
        (5, " ".join(WORDS[800:820]) + " " + " ".join(near)),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(spark, spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()}
    assert {pair for pair in found if pair[0] != 5} == {(2, 3), (3, 0), (4, 4)}
    assert {pair[0] for pair in found} == {2, 3, 4, 5}


def test_long_texts_are_learned_from(spark):
    """A very long text gives passages from its beginning to its end."""
    text = " ".join(str(n) for n in range(60_000))
    docs = spark.createDataFrame([(1, text), (2, "short"), (3, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 0)], "doc_id long, quality int")
    texts, found, _ = labelled_sample(docs, labels, "quality", F.lit(True), 10)
    assert found.tolist() == [1.0, 0.0]
    assert texts[0].startswith("0 1 2 ") and texts[0].endswith(" 59999")
    assert {int(n) // 6000 for line in texts[0].split("\n") for n in line.split()[1:-1]} == set(range(10))
    assert len(texts[0]) <= MAX_CHARS + 20
    assert texts[1] == "short"
