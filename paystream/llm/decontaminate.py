"""Search for benchmark passages in training documents, tolerant of replaced words, with spaced seeds.

A seed is a fixed mask over neighbouring words that ignores some positions, so a hash over the others still matches
when an ignored word was replaced. Every hit of a document's hash among the benchmark's is verified by lining up the
benchmark item with the document around the hit and counting equal words. Alignments that differ by a few words are
added up, as words were put in or left out between them. Phrases that several items share, such as the opening of their
questions, prove nothing by themselves: a document must also hold what is an item's own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.llm.row_keys import ROW_KEY, with_row_key
from paystream.llm.words import mixed, parts, split_words
from paystream.sources.tables import read_table

#: 1: the word counts, 0: any word may stand here.
SEEDS = ("11011011", "11101101", "10110111")
#: Items with fewer words than this can't be told from chance and are not searched for.
MIN_WORDS = 5
#: So many neighbouring words that at least so many different items hold are a shared phrase.
PHRASE, SHARING = 8, 3
#: Share of its words that proves an item with fewer than MIN_WORDS words of its own.
WHOLE = 0.9
#: Share of an item's words that a document must hold in line.
MIN_OVERLAP = 0.5
#: An excerpt counts, however long its item, if this many of so many neighbouring words of the item stand in line.
EXCERPT, EXCERPT_WINDOW = 13, 16
#: Equal words count towards several alignments only where this many of so many neighbouring words are equal.
DENSE, DENSE_WINDOW = 6, 8
#: Benchmark words searched for in one pass over the documents, and sent to every task.
BLOCK_WORDS = 1 << 20
_SLOTS = 20


class Index(NamedTuple):
    """Seed hashes of benchmark items in order, with item number and place; ``slots`` marks their leading bits.

    ``own`` marks the words of each item that belong to no shared phrase.
    """

    seeds: tuple[str, ...]
    hashes: np.ndarray
    item: np.ndarray
    place: np.ndarray
    slots: np.ndarray
    ids: list
    words: list[np.ndarray]
    own: list[np.ndarray]
    chars: int


def seeded(words: np.ndarray, seed: str) -> np.ndarray:
    """A hash for each place where the whole mask fits."""
    n = max(0, len(words) - len(seed) + 1)
    total = np.full(n, hash_of(seed), np.uint64)
    for at, counts in enumerate(seed):
        if counts == "1":
            total = (total ^ words[at : at + n]) * np.uint64(0xD6E8FEB86659FD93)
            total ^= total >> np.uint64(32)
    return mixed(total)


def hash_of(seed: str) -> int:
    return int(f"1{seed}", 2)


def build_index(items: list[tuple], seeds: tuple[str, ...] = SEEDS) -> Index:
    """Indexes (item_id, text) pairs; of items with equal words the one with the smallest item_id.

    An item shorter than the masks is looked up by all of its words.
    """
    distinct: dict[bytes, tuple] = {}
    for item in sorted(items, key=lambda item: (item[0] is None, item[0])):
        distinct.setdefault(split_words([0], [item[1] or ""]).hashes.tobytes(), item)
    items, words = list(distinct.values()), [np.frombuffer(w, np.uint64) for w in distinct]
    lengths = {len(w) for w in words if MIN_WORDS <= len(w) < max(map(len, seeds))}
    seeds = (*seeds, *("1" * n for n in sorted(lengths)))
    found = [(h, i, at) for i, w in enumerate(words) if len(w) >= MIN_WORDS for seed in seeds if "0" in seed or len(seed) == len(w) for at, h in enumerate(seeded(w, seed).tolist())]
    hashes, item, place = (np.array([f[k] for f in found], kind) for k, kind in ((0, np.uint64), (1, np.int64), (2, np.int64)))
    order = np.argsort(hashes)
    slots = np.zeros(1 << _SLOTS, bool)
    slots[hashes >> np.uint64(64 - _SLOTS)] = True
    return Index(seeds, hashes[order], item[order], place[order], slots, [i for i, _ in items], words, own_words(words), max((len(t or "") for _, t in items), default=0))


def own_words(items: list[np.ndarray]) -> list[np.ndarray]:
    """For each item, which of its words stand in no phrase that SHARING items hold."""
    phrases = [seeded(words, "1" * PHRASE) for words in items]
    known, holders = np.unique(np.concatenate([np.unique(p) for p in phrases] or [np.zeros(0, np.uint64)]), return_counts=True)
    shared = known[holders >= SHARING]
    return [~np.convolve(np.isin(p, shared), np.ones(PHRASE, bool))[: len(w)] if len(p) else np.ones(len(w), bool) for p, w in zip(phrases, items)]


def proven(same: np.ndarray, own: np.ndarray, min_overlap: float) -> bool:
    """Whether the equal words make up enough of an item, and of what is its own."""
    mine = int(own.sum())
    enough = (same & own).sum() >= min_overlap * mine if mine >= MIN_WORDS else same.sum() >= WHOLE * len(same)
    return bool((enough or own.all()) and same.sum() >= min_overlap * len(same))


def dense(same: np.ndarray) -> np.ndarray:
    """Those equal words that stand among others, not by chance."""
    window = np.ones(DENSE_WINDOW, np.int64)
    full = np.convolve(same, window) >= DENSE
    return same & (np.convolve(full, window, "valid") > 0)


def overlaps(words, index: Index, min_overlap: float) -> Iterator[tuple[int, int, float, int, int]]:
    """(row, item number, share of equal words, first and last place among ``words``) of verified hits."""
    starts: dict[tuple[int, int], set[int]] = {}
    for seed in index.seeds:
        hashes = seeded(words.hashes, seed)
        likely = np.flatnonzero(index.slots[hashes >> np.uint64(64 - _SLOTS)])
        low, high = (np.searchsorted(index.hashes, hashes[likely], side) for side in ("left", "right"))
        for at, a, b in zip(likely[high > low].tolist(), low[high > low].tolist(), high[high > low].tolist()):
            for k in range(a, b):
                starts.setdefault((int(words.row[at]), int(index.item[k])), set()).add(at - int(index.place[k]))
    for (row, item), found in starts.items():
        own = index.words[item]
        near: list[tuple[int, np.ndarray]] = []
        for start in sorted(found):
            first, last = max(start, 0), min(start + len(own), len(words.hashes))
            same = np.zeros(len(own), bool)
            same[first - start : last - start] = (words.hashes[first:last] == own[first - start : last - start]) & (words.row[first:last] == row)
            if proven(same, index.own[item], min_overlap):
                places = np.flatnonzero(same) + start
                yield row, item, float(same.sum() / len(own)), int(places[0]), int(places[-1])
            if near and start - near[-1][0] > max(DENSE_WINDOW, len(own) // 4):
                yield from _added_up(row, item, near, index.own[item], min_overlap)
                near = []
            near.append((start, dense(same)))
        yield from _added_up(row, item, near, index.own[item], min_overlap)


def _added_up(row: int, item: int, near: list[tuple[int, np.ndarray]], own: np.ndarray, min_overlap: float) -> Iterator[tuple[int, int, float, int, int]]:
    """The hit that neighbouring alignments (start, equal words) make together, if they hold enough of the item."""
    held = np.logical_or.reduce([same for _, same in near])
    places = np.unique(np.concatenate([np.flatnonzero(same) + start for start, same in near]))
    n = min(int(held.sum()), len(places))  # a phrase that the item repeats may stand in the document once
    excerpt = n >= EXCERPT and np.convolve(held & own, np.ones(EXCERPT_WINDOW, np.int64)).max() >= EXCERPT
    if n and (excerpt or n >= min_overlap * len(held) and proven(held, own, min_overlap)):
        yield row, item, n / len(held), int(places[0]), int(places[-1])


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple]]:
    """Benchmark items in blocks of bounded size, passing through one at a time."""
    block, size = [], 0
    for item_id, text in benchmark.select("item_id", "text").toLocalIterator():
        size += len((text or "").split())
        block.append((item_id, text))
        if size >= BLOCK_WORDS:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, min_overlap: float = MIN_OVERLAP) -> DataFrame:
    """Pairs of documents and benchmark items of which at least ``min_overlap`` of the words, or an excerpt, stand in line.

    Returns doc_id, item_id, overlap (share of the item's words), and start and stop of the passage in the text, in
    characters, for the best place of each pair. Null and empty texts match nothing; rows without a doc_id or item_id
    are searched like any other. Repeated rows give one pair, and items with equal words stand for one, the smallest
    item_id. Items of fewer than MIN_WORDS words are not searched for: they would mark every text that happens to hold
    them. Without documents or items there are no rows; further columns are ignored. The documents are read once for
    every block of BLOCK_WORDS benchmark words; equal items and shared phrases are found within a block.
    """
    return _leaks(spark, docs.select(F.col("doc_id").cast("long"), "text"), benchmark, min_overlap, "doc_id")


def _leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, min_overlap: float, key: str) -> DataFrame:
    """The pairs with the documents named by the column ``key``."""
    found = [_search(spark, docs, build_index(block), min_overlap, key) for block in _blocks(benchmark)]
    if not found:
        return spark.createDataFrame([], f"{key} {docs.schema[key].dataType.simpleString()}, item_id long, overlap double, start long, stop long")
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.union(more)
    best = F.max(F.struct("overlap", -F.col("start"), "stop")).alias("b")
    return pairs.groupBy(key, "item_id").agg(best).select(key, "item_id", "b.overlap", (-F.col("b.col2")).alias("start"), "b.stop")


def _search(spark: SparkSession, docs: DataFrame, index: Index, min_overlap: float, key: str) -> DataFrame:
    shared = spark.sparkContext.broadcast(index)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            hits = []
            for rows, texts, offsets in parts(batch["text"], overlap=2 * index.chars):
                words = split_words(list(range(len(rows))), texts)
                for part, item, share, first, last in overlaps(words, index, min_overlap):
                    hits.append((rows[part], index.ids[item], share, offsets[part] + int(words.start[first]), offsets[part] + int(words.end[last])))
            if hits:
                row, item, share, start, stop = zip(*hits)
                yield pa.record_batch(
                    [batch[key].take(pa.array(row)), pa.array(item, pa.int64()), pa.array(share), pa.array(start, pa.int64()), pa.array(stop, pa.int64())],
                    names=[key, "item_id", "overlap", "start", "stop"],
                )

    return docs.select(key, "text").mapInArrow(scan, f"{key} {docs.schema[key].dataType.simpleString()}, item_id long, overlap double, start long, stop long")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds a passage of the benchmark, with the item and the place."""
    return find_leaks(spark, read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def without_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns, whether or not their ids are null or repeated."""
    keyed = with_row_key(spark, docs)
    leaks = _leaks(spark, keyed, benchmark, MIN_OVERLAP, ROW_KEY).select(ROW_KEY).distinct()
    return keyed.join(leaks, ROW_KEY, "left_anti").drop(ROW_KEY)
