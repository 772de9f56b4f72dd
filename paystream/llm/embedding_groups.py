"""Near-duplicate embeddings: links every pair of vectors with a high cosine, and groups what the links connect.

Vectors are dealt out to shards. Each shard keeps balls of close vectors, so narrow that all members of one ball are
linked, and a small-world graph over the balls' centres. All vectors then pass through every shard. Distances to the
centres settle most links; the rest are computed. Neither the pairs of a dense group nor the links of a vector are ever
listed: a shard returns how many links each vector has there and one ball that it is connected to.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.llm.components import connected
from paystream.llm.small_world import SmallWorld
from paystream.llm.stored import Steps
from paystream.sources.tables import read_table

MIN_COSINE = 0.9
#: Vectors of a shard, which one task holds in memory, and the number of shards that small tables are dealt out to.
SHARD_ROWS, LEAST_SHARDS = 500_000, 8
#: Share of the balls in reach that audits must find, and how many vectors of each portion they search in full.
RECALL, AUDITED = 0.99, 64
BEAM, PORTION = 16, 2048
#: Angles closer than this to a limit are decided by the cosine itself.
MARGIN = 1e-6
#: Cosines computed at once.
PAIRS = 1 << 17


def _angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


class Shard:
    """Balls of the unit vectors of one shard, which count the links of other vectors to them."""

    def __init__(self, size: int, min_cosine: float) -> None:
        self.min_cosine, self.reach = min_cosine, float(np.arccos(min_cosine))
        self.radius = self.reach / 2 - MARGIN
        self.graph, self.beam = SmallWorld(size), BEAM
        self.rows, self.vectors, self.balls = [], [], []
        self.found = self.there = 0

    def add(self, rows: np.ndarray, vectors: np.ndarray) -> None:
        """Puts each vector into a ball whose centre is near enough, or makes it the centre of a new one."""
        for at in range(0, len(rows), 1024):
            some, single = vectors[at : at + 1024], vectors[at : at + 1024].astype(np.float32)
            ball = np.full(len(some), -1)
            least = np.float32(np.cos(self.radius - 2 * MARGIN))
            if len(self.graph):
                ids, near = self.graph.search(single, self.beam)
                best = near.argmax(axis=1)
                ball = np.where(near.max(axis=1) >= least, np.take_along_axis(ids, best[:, None], 1)[:, 0], -1)
            free = np.flatnonzero(ball < 0)
            close = single[free] @ single[free].T >= least
            centres, taken = [], np.zeros(len(free), bool)
            for i in range(len(free)):
                if not taken[i]:
                    ball[free[close[i] & ~taken]] = len(self.graph) + len(centres)
                    taken |= close[i]
                    taken[i] = True
                    ball[free[i]] = len(self.graph) + len(centres)
                    centres.append(free[i])
            self.graph.add(single[centres])
            self.rows.append(rows[at : at + 1024])
            self.vectors.append(some)
            self.balls.append(ball)

    def close(self) -> None:
        """Sorts the members by ball and distance from its centre, after the last one was added."""
        rows, vectors, balls = np.concatenate(self.rows), np.concatenate(self.vectors), np.concatenate(self.balls)
        self.rows = self.vectors = self.balls = None
        _, first = np.unique(balls, return_index=True)  # a ball's first member is its centre
        self.centres, self.centre_rows = vectors[first], rows[first]
        away = _angles(np.einsum("ij,ij->i", vectors, self.centres[balls]))
        order = np.argsort(4 * balls + away, kind="stable")
        self.places = (4 * balls + away)[order]
        self.members = vectors[order]
        by_row = np.argsort(rows)
        self.known, self.home = rows[by_row], balls[by_row]
        self.root = np.arange(len(first))

    def _own_ball(self, rows: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.known, rows), len(self.known) - 1)
        return np.where(self.known[at] == rows, self.home[at], -1)

    def _balls_in_reach(self, vectors: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a vector's place and a ball that may hold links of it, by beams as wide as audits demand."""
        single, least = vectors.astype(np.float32), np.float32(np.cos(self.reach + self.radius) - MARGIN)
        audit = np.argsort(own < 0, kind="stable")[:AUDITED]
        audit = np.unique(np.r_[audit, np.arange(0, len(own), max(1, len(own) // AUDITED))])
        true = single[audit] @ self.graph.vectors.T >= least
        while True:
            ids, near = self.graph.search(single, self.beam)
            hit = np.where(near[audit] >= least, ids[audit], -1)
            found = int((hit >= 0).sum())
            if self.found + found >= RECALL * (self.there + int(true.sum())) or self.beam >= len(self.graph):
                break
            self.beam *= 2
        self.found, self.there = self.found + found, self.there + int(true.sum())
        who, place = np.nonzero(near >= least)
        pairs, wide = [np.stack([who, ids[who, place]], 1)], self.beam
        full = np.flatnonzero((near >= least).all(axis=1)) if wide < len(self.graph) else []
        while len(full):  # whoever has nothing but hits in its beam may have more
            wide *= 2
            parts = max(1, PORTION * BEAM // wide)
            still = []
            for at in range(0, len(full), parts):
                some = full[at : at + parts]
                ids, near = self.graph.search(single[some], min(wide, len(self.graph)))
                who, place = np.nonzero(near >= least)
                pairs.append(np.stack([some[who], ids[who, place]], 1))
                still.append(some[(near >= least).all(axis=1)] if wide < len(self.graph) else some[:0])
            full = np.concatenate(still)
        home = np.flatnonzero(own >= 0)
        pairs = np.unique(np.concatenate([*pairs, np.stack([home, own[home]], 1)]), axis=0)
        return pairs[:, 0], pairs[:, 1]

    def links(self, rows: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per vector with any link here: its row, how many other members it links to, and the centre of a linked ball."""
        own = self._own_ball(rows)
        who, ball = self._balls_in_reach(vectors, own)
        away = _angles(np.einsum("ij,ij->i", vectors[who], self.centres[ball]))
        start = np.searchsorted(self.places, 4 * ball)
        end = np.searchsorted(self.places, 4 * ball + 3.5)
        sure = np.clip(np.searchsorted(self.places, 4 * ball + np.maximum(self.reach - away - MARGIN, 0)), start, end)
        sure = np.where(away + MARGIN < self.reach, sure, start)
        low = np.maximum(sure, np.searchsorted(self.places, 4 * ball + np.clip(away - self.reach - MARGIN, 0, 3.5)))
        count = sure - start
        open_pairs = np.flatnonzero(end > low)
        sizes = (end - low)[open_pairs]
        total = np.cumsum(sizes)
        at = 0
        while at < (total[-1] if len(total) else 0):  # portions may begin and end within a ball
            number = np.arange(at, min(at + PAIRS, total[-1]))
            pair = np.searchsorted(total, number, "right")
            member = low[open_pairs[pair]] + number - (total - sizes)[pair]
            close = np.einsum("ij,ij->i", vectors[who[open_pairs[pair]]], self.members[member]) >= self.min_cosine
            np.add.at(count, open_pairs[pair[close]], 1)
            at += PAIRS
        who, ball, count = who[count > 0], ball[count > 0], count[count > 0]
        places, first = np.unique(who, return_index=True)
        self._join(np.repeat(ball[first], np.diff([*first, len(who)])), ball)
        links = np.bincount(who, count, len(rows))[places].astype(np.int64) - (own[places] >= 0)
        some = links > 0
        return rows[places[some]], links[some], self.centre_rows[ball[first[some]]]

    def _join(self, a: np.ndarray, b: np.ndarray) -> None:
        """Notes that balls are connected."""
        while len(differ := np.flatnonzero(self.root[a] != self.root[b])):
            for x, y in np.unique(np.stack([self.root[a[differ]], self.root[b[differ]]], 1), axis=0).tolist():
                while self.root[x] != x:
                    x = int(self.root[x])
                while self.root[y] != y:
                    y = int(self.root[y])
                self.root[max(x, y)] = min(x, y)
            while (self.root[self.root] != self.root).any():
                self.root = self.root[self.root]

    def joined(self) -> tuple[np.ndarray, np.ndarray]:
        """Centres of balls and the centre each is connected to."""
        some = np.flatnonzero(self.root != np.arange(len(self.root)))
        return self.centre_rows[some], self.centre_rows[self.root[some]]


def _unit(batch: pa.RecordBatch) -> np.ndarray:
    vectors = batch["embedding"].flatten().to_numpy().astype(float).reshape(len(batch), -1)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _search(min_cosine: float):
    def told(rows, links, to) -> pa.RecordBatch:
        return pa.record_batch({"row": np.asarray(rows, np.int64), "links": np.asarray(links, np.int64), "to": np.asarray(to, np.int64)})

    def merged(shard: Shard) -> pa.RecordBatch:
        centres, others = shard.joined()
        return told(centres, np.zeros(len(centres)), others)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come by shard, its members first and then all vectors."""
        shard, number, asked = None, None, False
        for batch in batches:
            keys = np.stack([batch[c].to_numpy() for c in ("size", "shard", "asks")], 1).astype(np.int64)
            starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)]).tolist() if len(keys) else []
            for start, end in zip(starts, [*starts[1:], len(keys)]):
                size, of, asks = keys[start].tolist()
                if (size, of) != number:
                    if asked:
                        yield merged(shard)
                    shard, number, asked = Shard(size, min_cosine), (size, of), False
                part = batch.slice(start, end - start)
                if not asks:
                    shard.add(part["row"].to_numpy(), _unit(part))
                    continue
                if not asked:
                    if not shard.rows:
                        shard, number = None, None  # a shard without members
                        continue
                    shard.close()
                    asked = True
                for at in range(0, len(part), PORTION):
                    yield told(*shard.links(part["row"].to_numpy()[at : at + PORTION], _unit(part.slice(at, PORTION))))
        if asked:
            yield merged(shard)

    return scan


def near_embeddings(
    spark: SparkSession, vectors: DataFrame, min_cosine: float = MIN_COSINE, shard_rows: int = SHARD_ROWS, least_shards: int = LEAST_SHARDS
) -> DataFrame:
    """Per row of ``vectors`` (vec_id, embedding): vec_id, n_links, component_id and kept.

    n_links counts the other rows whose cosine with it is at least ``min_cosine`` (above 0), component_id is the
    smallest vec_id that such links reach, its own included, and kept tells whether that is its own. Links that are
    counted hold in double precision; the search may miss a few (see ``RECALL``). Vectors that are null, empty or zero,
    or hold a null or non-finite entry, link with nothing; nor do vectors of different lengths. Repeated rows link with
    each other. A row without a vec_id takes the component_id of its group, null if no other has one. Further columns
    are ignored; an empty table gives no rows.
    """
    store = Steps(spark, "embedding-groups")
    rows = store(vectors.select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long"), "embedding"))
    value = lambda c: c.cast("double")
    bad = F.exists("embedding", lambda c: c.isNull() | F.isnan(c) | (F.abs(value(c)) == float("inf")))
    some = rows.where(F.col("embedding").isNotNull() & ~bad & F.exists("embedding", lambda c: c != 0)).select("row", "embedding", F.size("embedding").alias("size"))
    shards = max(least_shards, -(-some.count() // shard_rows))
    members = some.withColumns({"asks": F.lit(0), "shard": F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int")})
    asking = some.withColumns({"asks": F.lit(1), "shard": F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))})
    dealt = members.union(asking).repartition(4 * shards, "size", "shard").sortWithinPartitions("size", "shard", "asks", "row")
    found = store(dealt.mapInArrow(_search(min_cosine), "row long, links long, to long"))

    links = found.groupBy("row").agg(F.sum("links").alias("n_links"))
    groups = connected(spark, found.select(F.col("row").alias("a"), F.col("to").alias("b"))).withColumnRenamed("id", "row")
    placed = store(rows.select("row", "vec_id").join(links, "row", "left").join(groups, "row", "left"))
    least = placed.where("component is not null").groupBy("component").agg(F.min("vec_id").alias("least"))
    own = F.when(F.col("component").isNull(), F.col("vec_id")).otherwise(F.col("least"))
    return placed.join(least, "component", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), own.alias("component_id"), F.col("vec_id").eqNullSafe(own).alias("kept")
    )


def near_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of nearly equal vectors over the whole embeddings table."""
    return near_embeddings(spark, read_table(spark, sf_dir, "embeddings"))
