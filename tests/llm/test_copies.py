"""Copies, shared lines and benchmark passages against brute-force versions on small made-up texts."""

import hashlib
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from paystream.llm import decontaminate, exact_dedup, line_dedup, simhash

# invented words and texts, with odd rows: no text, no words, no id, and a repeated row
RNG = random.Random(3)
WORDS = ["".join(RNG.choices("abcdeéñü", k=RNG.randint(2, 7))) for _ in range(300)]
LONG = RNG.choices(WORDS, k=400)
TEXTS = [" ".join(RNG.choices(WORDS, k=RNG.randint(1, 60))) for _ in range(60)]
TEXTS += [" ".join(LONG[:i] + ["other"] + LONG[i + 1 :]) for i in range(0, 390, 13)]
TEXTS += [TEXTS[0] + " \n", TEXTS[0].replace(" ", "\t"), "", "  \n\t", None, "one"]
ROWS = [(i * 3 + 1, text) for i, text in enumerate(TEXTS)] + [(None, TEXTS[1]), (4, TEXTS[1])]


@pytest.fixture(scope="module")
def docs(spark):
    odd = spark.createDataFrame(ROWS, "doc_id long, text string")
    return odd.withColumns({"kept": F.lit("x"), "component_id": F.lit(1), "digest": F.lit(2), "node": F.lit(3)})


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


@pytest.mark.parametrize("digest_bits", [256, 4])
def test_exact_copies(spark, docs, digest_bits):
    found = exact_dedup.deduplicate(spark, docs, digest_bits).collect()
    groups = {}
    for doc_id, text in ROWS:
        groups.setdefault("".join((text or "").split()), []).append((-len(text or ""), doc_id is None, doc_id))
    by_digest = {hashlib.sha256(text.encode()).hexdigest(): members for text, members in groups.items()}
    assert len(found) == len(ROWS)
    assert sum(row.kept for row in found) == len(groups)
    for row in found:
        members = by_digest[row.text_sha256]
        assert (row.keep_id, row.group_size) == (min(members)[2], len(members))


def test_copies_among_rows_without_ids_and_with_repeated_ids(spark, scratch_dir):
    # made-up texts in one file, so that only the row itself tells where a text stands
    rows = [(None, "a b"), (None, "ab"), (None, "c"), (5, "c"), (5, "d"), (5, "d "), (None, "e")]
    spark.createDataFrame(rows, "doc_id long, text string").coalesce(1).write.parquet(f"{scratch_dir}/docs")
    found = exact_dedup.deduplicate(spark, spark.read.parquet(f"{scratch_dir}/docs")).collect()
    sizes = sorted((row.doc_id or 0, row.keep_id or 0, row.group_size, row.kept) for row in found)
    assert sizes == [(0, 0, 1, True), (0, 0, 2, False), (0, 0, 2, True), (0, 5, 2, False), (5, 5, 2, False), (5, 5, 2, True), (5, 5, 2, True)]


@pytest.mark.parametrize("stored", [True, False])
@pytest.mark.parametrize("stage", [exact_dedup.without_copies, simhash.one_of_each_group])
def test_one_row_of_each_text_stays(spark, scratch_dir, stage, stored):
    """Neither a missing id nor one that is repeated decides whether a text stays."""
    texts = [" ".join(WORDS[i : i + 40]) for i in range(0, 200, 40)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[2]), (7, texts[3]), (None, texts[3]), (8, texts[4]), (9, texts[4])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("kept", F.lit("x"))
    if stored:
        docs.write.parquet(f"{scratch_dir}/docs")
        docs = spark.read.parquet(f"{scratch_dir}/docs")
    found = stage(spark, docs)
    assert found.columns == docs.columns
    assert sorted((row.text, row.doc_id or 0) for row in found.collect()) == sorted(zip(texts, (0, 0, 7, 7, 8)))


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


@pytest.mark.parametrize("node_rows, last_id", [(16_384, 1_000), (2, 180)])
def test_near_copies(spark, docs, node_rows, last_id):
    """Small nodes make the index divide further; the long texts, all alike, are left out there."""
    rows = [row for row in ROWS if (row[0] or 0) <= last_id]
    found = simhash.near_duplicates(spark, docs.where(F.coalesce("doc_id", F.lit(0)) <= last_id), node_rows=node_rows).collect()
    prints = {doc_id: plain_fingerprint(text) for doc_id, text in rows if doc_id}
    component = {doc_id: doc_id for doc_id in prints}
    for _ in prints:
        for a in prints:
            component[a] = min(component[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
    assert len(found) == len(rows)
    for row in found:
        if row.doc_id:
            assert (int(row.fingerprint, 16), row.component_id) == (prints[row.doc_id], component[row.doc_id])
    assert last_id < 1_000 or len(set(component.values())) < len(component) - 5


def test_spark_and_python_agree_on_the_shingle_hash(spark):
    assert spark.range(1).select(F.xxhash64(F.lit("a b c é"))).first()[0] == np.uint64(xxhash.xxh64_intdigest("a b c é", 42)).astype(np.int64)


def test_shared_lines(spark):
    texts = {1: "Shared menu line\nown one text", 2: " shared MENU line \nshort\nshort\n", 3: "short\nSHARED menu line\nshared menu line", 4: None, 5: "ÉÉ shared línea"}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("keys", F.lit(1))
    found = {row.doc_id: (row.text, row.n_lines, row.n_dropped) for row in line_dedup.drop_shared_lines(rows).collect()}
    assert found == {1: (texts[1], 2, 0), 2: ("short\nshort\n", 4, 1), 3: ("short", 3, 2), 4: ("", 1, 0), 5: (texts[5], 1, 0)}


def test_benchmark_passages(spark, docs):
    item = RNG.choices(WORDS, k=30)
    replaced = [*item]
    replaced[7] = replaced[19] = "changed"
    texts = [(1, "before " + " ".join(item) + " after"), (2, " ".join(LONG[:50] + replaced + LONG[:9])), (3, " ".join(item[:9])), (4, " ".join(reversed(item))), (5, None), (6, "x " + " ".join(LONG[100:106]))]
    rows = spark.createDataFrame(texts, "doc_id long, text string").withColumn("item_id", F.lit("clash"))
    benchmark = spark.createDataFrame([(70, " ".join(item)), (71, " ".join(LONG[100:106])), (72, ""), (73, None)], "item_id long, text string")
    found = {(row.doc_id, row.item_id): row for row in decontaminate.find_leaks(spark, rows, benchmark).collect()}
    assert set(found) == {(1, 70), (2, 70), (6, 71)}
    assert texts[0][1][found[1, 70].start : found[1, 70].stop] == " ".join(item)
    assert found[2, 70].overlap == pytest.approx(28 / 30)
    assert decontaminate.find_leaks(spark, rows, benchmark.where("false")).count() == 0


def test_excerpts_and_interrupted_copies_of_long_passages(spark):
    # made-up passage of 200 different words
    item = WORDS[:200]
    cut = item[:50] + ["extra"] + item[50:100] + ["extra"] + item[100:150] + ["extra"] + item[150:]
    other = WORDS[200:]
    texts = [(1, other[:40] + item[60:150] + other[40:]), (2, other[:30] + cut), (3, other + item[20:30]), (None, item[100:120]), (5, other), (5, item[:30])]
    docs = spark.createDataFrame([(doc_id, " ".join(words)) for doc_id, words in texts], "doc_id long, text string")
    benchmark = spark.createDataFrame([(70, " ".join(item))], "item_id long, text string")
    found = {row.doc_id: row for row in decontaminate.find_leaks(spark, docs, benchmark).collect()}
    assert {doc_id: round(row.overlap, 2) for doc_id, row in found.items()} == {1: 0.45, 2: 1.0, None: 0.1, 5: 0.15}
    assert " ".join(texts[0][1])[found[1].start : found[1].stop] == " ".join(item[60:150])
    kept = decontaminate.without_leaks(spark, docs, benchmark).collect()
    assert sorted((row.doc_id, row.text) for row in kept) == [(3, " ".join(texts[2][1])), (5, " ".join(other))]


def test_empty_tables(spark, nothing):
    assert exact_dedup.deduplicate(spark, nothing).count() == 0
    assert simhash.near_duplicates(spark, nothing).count() == 0
    assert line_dedup.drop_shared_lines(nothing).count() == 0
