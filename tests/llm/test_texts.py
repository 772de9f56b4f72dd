"""Tokens as exact round trips, licence notices, and archives with damage put in for the test."""

import os

from pyspark.sql import functions as F

from paystream.llm import byte_bpe, licenses, warc


def test_tokens_equal_those_of_the_whole_text(spark):
    ranks = byte_bpe.default_rank_file()
    texts = ["a b  c\n\n  d's it're " * 30, None, "", "x" * 500 + " yy " * 40, " " * 300 + "end", "l'été ñandú 's're \n \t 12345 !!?? " * 20, "<|endoftext|> it's we're I'll " * 60]
    docs = spark.createDataFrame([*enumerate(texts), (None, "no id"), (0, texts[0])], "doc_id long, text string").withColumn("ids", F.lit(1))
    found = byte_bpe.decode(byte_bpe.encode(docs, ranks, chunk=50, overlap=16), ranks).collect()
    assert len(found) == len(texts) + 2
    for row in found:
        text = "no id" if row.doc_id is None else texts[row.doc_id] or ""
        assert list(row.ids) == byte_bpe.encoding(ranks).encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_license_notices(spark):
    texts = ["Intro. Licensed under the Apache Licence, version 2.0. End", "released  under the\nMIT license", "no notice", None, "See the licence under which it was released"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("license", F.lit("clash"))
    found = {row.doc_id: row for row in licenses.scan_licenses(spark, docs).collect()}
    assert {doc_id: row.license for doc_id, row in found.items()} == {0: "Apache-2.0", 1: "MIT"}
    assert texts[0][found[0].start : found[0].stop] == "Licensed under the Apache Licence, version 2.0"
    assert 0.9 < found[0].coverage < 1


def test_whole_licenses_at_every_offset(spark):
    headers = {
        "GPL-3.0": "This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.",
        "AGPL-3.0": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    }
    whole = {path.stem: path.read_text("utf-8").strip() for path in licenses.TEXTS.glob("*.txt")}
    assert {"MIT", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "ISC", "Unlicense"} <= set(whole)
    cases = [(name, "x" * n + " " + text + " end", 1.0) for name, text in [*headers.items(), *whole.items()] for n in range(8)]
    # made-up changes: a sentence put in, and another holder's name
    cases.append(("MIT", whole["MIT"].replace("The above", "This sentence was added by the people who keep the project. The above"), 1.0))
    cases.append(("BSD-3-Clause", whole["BSD-3-Clause"].replace("copyright holder nor", "University nor"), 0.98))
    cases.append(("MIT MIT", whole["MIT"] + "\n\n" + whole["MIT"], 1.0))
    for name in ("GPL-3.0", "GPL-2.0"):
        cases.append((name, "notes " + whole[name][: len(whole[name]) * 6 // 10], 0.58))
    docs = spark.createDataFrame([(i, text) for i, (_, text, _) in enumerate(cases)], "doc_id long, text string")
    found = {}
    for row in licenses.scan_licenses(spark, docs).collect():
        found.setdefault(row.doc_id, []).append(row)
    for i, (names, _, coverage) in enumerate(cases):
        assert [row.license for row in found.get(i, [])] == names.split(), (i, names)
        assert all(row.coverage >= coverage for row in found[i])


def test_audit_finds_damaged_records(spark, scratch_dir):
    pages = spark.createDataFrame([(i, f"http://example.org/{i}", f"<p>page é {i}</p>" * (i % 50)) for i in range(400)] + [(None, None, None)], "page_id long, url string, html string")
    records = warc.archive_pages(pages, "2025-01-01T00:00:00Z", records_per_file=150)
    sound = warc.record_digests(records)
    damaged = warc.record_digests(records.where("record_id is null or record_id <> 7").withColumn("record", F.when(F.col("record_id") == 33, F.translate("record", "p", "q")).otherwise(F.col("record"))))
    found = {(row.record_id, row.finding) for row in warc.audit(spark, sound, damaged).collect()}
    assert found == {("33", "changed"), ("7", "missing")}
    # one file: a lost and a longer record move all that follow, and a repeated one appears
    records = warc.archive_pages(pages, "2025-01-01T00:00:00Z", records_per_file=10_000)
    longer = F.when(F.col("record_id") == 9, F.concat("record", F.lit("more"))).otherwise(F.col("record"))
    moved = records.where("record_id is null or record_id <> 3").withColumn("record", longer)
    moved = moved.union(records.where("record_id = 200"))
    rows = warc.audit(spark, warc.record_digests(records), warc.record_digests(moved)).collect()
    assert {(row.record_id, row.finding) for row in rows} == {("3", "missing"), ("9", "changed"), ("200", "added")} and len(rows) == 3
    assert warc.audit(spark, sound, sound).count() == 0
    assert warc.audit(spark, sound.where("false"), sound.where("false")).count() == 0


def test_archive_files_hold_the_records(spark, scratch_dir):
    pages = spark.createDataFrame([(i, "u", "<p>é\r\n\r\n</p>" * i) for i in range(20)], "page_id long, url string, html string")
    records = warc.archive_pages(pages, "2025-01-01T00:00:00Z").orderBy("record_id").collect()
    with open(os.path.join(scratch_dir, "pages-0"), "wb") as archive:
        archive.write("".join(row.record for row in records).encode() + b"torn off")
    found = warc.read_digests(spark, scratch_dir).orderBy("offset").collect()
    expected = warc.record_digests(warc.archive_pages(pages, "2025-01-01T00:00:00Z")).orderBy("offset").collect()
    assert [(r.file, r.offset, r.length, r.sha256) for r in found[:-1]] == [(r.file, r.offset, r.length, r.sha256) for r in expected]
    assert (found[-1].length, found[-1].record_id) == (8, None)
