"""Search for licence texts and notices in documents with winnowed fingerprints and chained alignment.

A template's text is cut into overlapping runs of characters, and the smallest hash of every window of runs is kept.
The kept hashes of all templates form an inverted index. Documents are winnowed alike; where their hashes meet a
template's, equal pieces of both texts are chained in order, and what lies between them is aligned. This tolerates
changed, missing and added characters, words and sentences.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.llm.words import folded, mixed, parts, points
from paystream.sources.tables import read_table

_GNU = "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
_CC = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
#: Notices by which works are put under common licences, by SPDX identifier.
NOTICES = {
    "MIT": [
        "Released under the MIT License.",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction',
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    ],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.", _GNU.format("program", "General Public License", "3")],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        _GNU.format("program", "General Public License", "2"),
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation.",
    ],
    "LGPL-3.0": [_GNU.format("library", "Lesser General Public License", "3")],
    "LGPL-2.1": [_GNU.format("library", "Lesser General Public License", "2.1")],
    "AGPL-3.0": [_GNU.format("program", "Affero General Public License", "3")],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
} | {
    f"CC-{short}-4.0": [f"Licensed under CC {short} 4.0.", f"This work is licensed under a Creative Commons {name} 4.0 International License."]
    for short, name in _CC.items()
}
#: Whole licences, without the lines that name a work's own authors; each file is named by SPDX identifier.
TEXTS = Path(__file__).with_name("license_texts")
#: Characters in a run and runs in a window: any match of RUN + WINDOW - 1 characters leaves a common hash.
RUN, WINDOW = 8, 4
#: Share of a notice's kept hashes, and number of them, that must meet before texts are aligned.
CANDIDATE_SHARE, CANDIDATE_HITS = 0.15, 2
#: Longest addition to a document within a notice, as a share of the notice.
GAP = 0.25
#: A longer stretch of a notice without any equal run is other text and isn't aligned.
STRETCH = 32
MIN_COVERAGE = 0.9
#: So many letters and digits of a licence in order are part of it, whatever else is missing.
PART = 1_000
_SLOTS = 20


class Templates(NamedTuple):
    """Notices as folded characters, and their kept hashes in order with notice number and place."""

    names: list[str]
    chars: list[np.ndarray]
    hashes: np.ndarray
    notice: np.ndarray
    place: np.ndarray
    slots: np.ndarray
    least: list[float]


def known_notices() -> dict[str, list[str]]:
    """NOTICES and the whole licences."""
    texts = {path.stem: path.read_text("utf-8") for path in sorted(TEXTS.glob("*.txt"))}
    return {name: [*NOTICES.get(name, []), *([texts[name]] if name in texts else [])] for name in sorted({*NOTICES, *texts})}


def fold(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Letters and digits in lower case, and where each stands in the text."""
    chars = folded()[points(text)]
    kept = np.flatnonzero(chars)
    return chars[kept].astype(np.uint64), kept


def winnow(chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest hash of every window of runs, once each, and where its run begins."""
    if len(chars) < RUN:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    runs = np.zeros(len(chars) - RUN + 1, np.uint64)
    for i in range(RUN):
        runs = runs * np.uint64(0x100000001B3) + chars[i : i + len(runs)]
    runs = mixed(runs)
    least = runs.copy()
    window = min(WINDOW, len(runs))
    for i in range(1, window):
        least[: len(runs) - i] = np.minimum(least[: len(runs) - i], runs[i:])
    least = least[: len(runs) - window + 1]
    kept = np.zeros(len(runs), bool)
    for i in range(window):
        kept[i : i + len(least)] |= runs[i : i + len(least)] == least
    at = np.flatnonzero(kept)
    return runs[at], at


def build_templates(notices: dict[str, list[str]]) -> Templates:
    """Indexes the notices; those with fewer characters than a run are never found."""
    pairs = [(name, fold(text)[0]) for name, texts in notices.items() for text in texts]
    kept = [winnow(chars) for _, chars in pairs]
    hashes = np.concatenate([np.zeros(0, np.uint64), *[h for h, _ in kept]])
    order = np.argsort(hashes, kind="stable")
    notice = np.repeat(np.arange(len(pairs)), [len(h) for h, _ in kept])[order]
    place = np.concatenate([np.zeros(0, np.int64), *[at for _, at in kept]])[order]
    slots = np.zeros(1 << _SLOTS, bool)
    slots[hashes >> np.uint64(64 - _SLOTS)] = True
    return Templates([name for name, _ in pairs], [chars for _, chars in pairs], hashes[order], notice, place, slots, [max(CANDIDATE_HITS, CANDIDATE_SHARE * len(h)) for h, _ in kept])


def pieces(place: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Joins hits at the same distance and close together; rows (place in the notice, place in the text, length)."""
    order = np.lexsort((at, at - place))
    place, at = place[order], at[order]
    first = np.flatnonzero(np.concatenate(([True], (np.diff(at - place) != 0) | (np.diff(at) > RUN + WINDOW))))
    last = np.append(first[1:], len(at)) - 1
    found = np.stack([place[first], at[first], at[last] - at[first] + RUN], axis=1)
    return found[np.argsort(found[:, 1], kind="stable")]


def chains(found: np.ndarray, gap: float, least: float) -> Iterator[np.ndarray]:
    """Pieces that follow each other in both texts, at most ``gap`` apart in the document, longest chains first."""
    place, at, length = found.T
    score, before = length.astype(float), np.full(len(found), -1)
    low = np.searchsorted(at, at - gap - length.max())
    for i in range(1, len(found)):
        j = slice(low[i], i)
        apart = at[i] - at[j] - length[j]
        shared = np.maximum(np.maximum(-apart, place[j] + length[j] - place[i]), 0)
        fits = (place[j] < place[i]) & (at[j] < at[i]) & (shared < length[i]) & (apart <= gap)
        total = np.where(fits, score[j] - shared - 0.01 * np.maximum(apart, 0), 0)
        if len(total) and total.max() > 0:
            before[i] = low[i] + total.argmax()
            score[i] += total.max()
    used = np.zeros(len(found), bool)
    for i in np.argsort(-score, kind="stable").tolist():
        if score[i] < least:
            return
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            i = int(before[i])
        if chain:
            yield found[chain[::-1]]


def in_order(notice: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Places in ``text`` of the longest sequence of characters that both hold in order."""
    ahead = 0
    while ahead < min(len(notice), len(text)) and notice[ahead] == text[ahead]:
        ahead += 1
    a, b = notice[ahead:], text[ahead:]
    back = 0
    while back < min(len(a), len(b)) and a[-1 - back] == b[-1 - back]:
        back += 1
    a, b = a[: len(a) - back], b[: len(b) - back]
    middle = []
    if 0 < len(a) <= STRETCH and 0 < len(b) <= 2 * STRETCH:
        most = np.zeros((len(a) + 1, len(b) + 1), np.int64)
        for i, char in enumerate(a):
            most[i + 1, 1:] = np.maximum.accumulate(np.maximum(most[i, 1:], most[i, :-1] + (b == char)))
        i, j = len(a), len(b)
        while i and j:
            if most[i, j] == most[i, j - 1]:
                j -= 1
            elif most[i, j] == most[i - 1, j]:
                i -= 1
            else:
                i, j = i - 1, j - 1
                middle.append(ahead + j)
    return np.array([*range(ahead), *middle[::-1], *range(len(text) - back, len(text))], np.int64)


def align(notice: np.ndarray, text: np.ndarray, chain: np.ndarray) -> tuple[int, int, int]:
    """How many characters of ``notice`` stand in order in ``text`` along the chain, and the first and last place."""
    place, at, _ = chain[0].tolist()
    begin = max(0, at - place - RUN)
    # before the first piece both are read backwards, so that the characters next to it count first
    matched = [at - 1 - in_order(notice[:place][::-1], text[begin:at][::-1])]
    for start, where, length in chain.tolist():
        skip = max(0, place - start, at - where)
        start, where, length = start + skip, where + skip, length - skip
        if length <= 0:
            continue
        matched.append(at + in_order(notice[place:start], text[at:where]))
        matched.append(where + np.flatnonzero(notice[start : start + length] == text[where : where + length]))
        place, at = start + length, where + length
    matched.append(at + in_order(notice[place:], text[at : at + len(notice) - place + RUN]))
    places = np.concatenate(matched)
    return len(places), int(places.min()), int(places.max())


def find_notices(text: str, templates: Templates, min_coverage: float) -> Iterator[tuple[int, float, str, int, int]]:
    """(characters found, coverage, licence, start, stop) for every notice in a text, also for several in one place."""
    chars, places = fold(text)
    hashes, at = winnow(chars)
    likely = np.flatnonzero(templates.slots[hashes >> np.uint64(64 - _SLOTS)])
    low, high = (np.searchsorted(templates.hashes, hashes[likely], side) for side in ("left", "right"))
    times = high - low
    if not times.any():
        return
    entry = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
    notice, where = templates.notice[entry], np.repeat(at[likely], times)
    for number in np.flatnonzero(np.bincount(notice, minlength=len(templates.least)) >= templates.least).tolist():
        own, hit = templates.chars[number], notice == number
        for chain in chains(pieces(templates.place[entry[hit]], where[hit]), GAP * len(own), CANDIDATE_SHARE * len(own)):
            same, first, last = align(own, chars, chain)
            if same >= min(min_coverage * len(own), PART):
                yield same, same / len(own), templates.names[number], int(places[first]), int(places[last]) + 1


def best_in_place(found: Iterable[tuple[int, float, str, int, int]]) -> Iterator[tuple[int, float, str, int, int]]:
    """Of notices in the same place the one with most characters found, then the best covered one."""
    taken: list[tuple[int, int]] = []
    for hit in sorted(found, key=lambda x: (-x[0], -x[1], x[2:])):
        if all(hit[4] <= a or hit[3] >= b for a, b in taken):
            taken.append(hit[3:])
            yield hit


def scan_licenses(spark: SparkSession, docs: DataFrame, notices: dict[str, list[str]] | None = None, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Rows (doc_id, license, coverage, start, stop) for the licence notices in ``docs`` (doc_id, text).

    ``coverage`` is the share of the notice's letters and digits found in order, start and stop the place in characters.
    Notices are reported from ``min_coverage`` on, long ones also in part, from PART letters and digits. A notice that occurs
    several times gives a row each time. Null and empty texts, and an empty table, give no rows; a
    null doc_id is kept; repeated rows repeat in the result; further columns are ignored. ``notices`` maps licences to
    the texts to look for, by default ``known_notices()``.
    """
    notices = known_notices() if notices is None else notices
    shared = spark.sparkContext.broadcast(build_templates(notices))
    longest = max([len(t) for texts in notices.values() for t in texts], default=0)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = shared.value
        for batch in batches:
            found: dict[int, list] = {}
            for rows, texts, offsets in parts(batch["text"], overlap=2 * longest):
                for row, text, at in zip(rows, texts, offsets):
                    for *match, start, stop in find_notices(text, templates, min_coverage):
                        found.setdefault(row, []).append((*match, at + start, at + stop))
            hits = [(row, *hit) for row, of_row in found.items() for hit in best_in_place(of_row)]
            if hits:
                row, _, coverage, name, start, stop = zip(*hits)
                yield pa.record_batch(
                    [batch["doc_id"].take(pa.array(row)), pa.array(name), pa.array(coverage, pa.float64()), pa.array(start, pa.int64()), pa.array(stop, pa.int64())],
                    names=["doc_id", "license", "coverage", "start", "stop"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, "doc_id long, license string, coverage double, start long, stop long")


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return scan_licenses(spark, read_table(spark, sf_dir, "documents"))
