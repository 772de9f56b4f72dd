"""A hierarchical navigable small-world graph over unit vectors that is built and searched for many vectors at once.

Layers hold the first 32, 512, 8,192 ... vectors and the lowest one all of them. A search starts among the topmost
vectors and walks down; in each layer it follows links from the best vectors found so far, its beam.
"""

from __future__ import annotations

import numpy as np

DEGREE = 24
#: Beam while building, and in the layers above the lowest.
BUILD_BEAM, DESCENT_BEAM = 32, 8
TOP, GROWTH = 32, 16
#: Most marks of visited vectors that a search keeps at once.
MARKS = 1 << 26


class SmallWorld:
    """Finds vectors of high cosine; ``vectors`` holds those added so far as rows of single precision."""

    def __init__(self, size: int) -> None:
        self.vectors = np.zeros((0, size), np.float32)
        self.layers = [np.zeros((0, DEGREE), np.int32)]

    def __len__(self) -> int:
        return len(self.vectors)

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """For each query up to ``beam`` vectors, as their numbers (-1 for none) and cosines, in no order."""
        step = max(16, min(2048, MARKS // max(1, len(self))))
        parts = [self._descend(queries[at : at + step], beam) for at in range(0, len(queries), step)]
        if not parts:
            return np.zeros((0, beam), np.int64), np.zeros((0, beam), np.float32)
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])

    def _descend(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        top = min(TOP, len(self))
        ids, near = np.tile(np.arange(top), (len(queries), 1)), queries @ self.vectors[:top].T
        for layer in self.layers[1:]:
            ids, near = self._walk(layer, queries, ids, near, beam if layer is self.layers[-1] else DESCENT_BEAM)
        return ids, near

    def _walk(self, layer: np.ndarray, queries: np.ndarray, ids: np.ndarray, near: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        seen = np.zeros((len(queries), len(layer) + 1), bool)
        seen[:, -1] = True  # where -1, no link, points
        np.put_along_axis(seen, ids, True, axis=1)
        ids, near, waiting = _best(beam, ids, near, ids >= 0)
        active = np.arange(len(queries))
        while len(active):
            open_near = np.where(waiting[active], near[active], -np.inf)
            place = open_near.argmax(axis=1)
            going = open_near[np.arange(len(active)), place] > -np.inf
            active, place = active[going], place[going]
            waiting[active, place] = False
            linked = layer[ids[active, place]]
            fresh = ~seen[active[:, None], linked]
            seen[active[:, None], linked] = True
            some = fresh.any(axis=1)
            rows, linked, fresh = active[some], linked[some], fresh[some]
            if len(rows):
                found = np.where(fresh, (self.vectors[linked] @ queries[rows][:, :, None])[:, :, 0], -np.inf)
                ids[rows], near[rows], waiting[rows] = _best(
                    beam, np.hstack([ids[rows], linked]), np.hstack([near[rows], found]), np.hstack([waiting[rows], fresh])
                )
        return np.where(near > -np.inf, ids, -1), near

    def add(self, vectors: np.ndarray) -> None:
        """Adds vectors; each portion is linked to those before it and within itself."""
        at = 0
        while at < len(vectors):
            many = max(TOP, min(1024, len(self)))
            if TOP * GROWTH ** (len(self.layers) - 1) == len(self):  # a new lowest layer begins as a copy
                self.layers.append(self.layers[-1].copy())
            room = TOP * GROWTH ** (len(self.layers) - 1) - len(self)
            self._link(vectors[at : at + min(many, room)])
            at += min(many, room)

    def _link(self, new: np.ndarray) -> None:
        before = len(self)
        if before:
            ids, near = self.search(new, BUILD_BEAM)
        else:
            ids, near = np.zeros((len(new), 0), np.int64), np.zeros((len(new), 0), np.float32)
        self.vectors = np.vstack([self.vectors, new])
        among = new @ new.T
        np.fill_diagonal(among, -np.inf)
        closest = np.argsort(-among, axis=1, kind="stable")[:, :BUILD_BEAM]
        ids = np.hstack([ids, closest + before])
        near = np.hstack([near, np.take_along_axis(among, closest, axis=1)])
        own = np.arange(before, before + len(new))
        chosen = self._spread(np.where(near > -np.inf, ids, -1), near)
        links = np.vstack([self.layers[-1], chosen])

        # Links back: each vector that was chosen chooses anew among its links and those who chose it.
        to, source = chosen.ravel(), np.repeat(own, DEGREE)
        source, to = source[to >= 0], to[to >= 0]
        again = np.unique(to)
        to, source = np.concatenate([np.repeat(again, DEGREE), to]), np.concatenate([links[again].ravel(), source])
        to, source = to[source >= 0], source[source >= 0]
        pairs = np.unique(np.stack([to, source], 1), axis=0)
        near = np.einsum("ij,ij->i", self.vectors[pairs[:, 0]], self.vectors[pairs[:, 1]])
        order = np.lexsort((-near, pairs[:, 0]))
        pairs, near = pairs[order], near[order]
        starts = np.searchsorted(pairs[:, 0], again)
        rank = np.arange(len(pairs)) - np.repeat(starts, np.diff([*starts, len(pairs)]))
        few = rank < 2 * DEGREE
        table, cosines = np.full((len(again), 2 * DEGREE), -1), np.full((len(again), 2 * DEGREE), -np.inf, np.float32)
        row = np.searchsorted(again, pairs[few, 0])
        table[row, rank[few]], cosines[row, rank[few]] = pairs[few, 1], near[few]
        links[again] = self._spread(table, cosines)
        self.layers[-1] = links

    def _spread(self, ids: np.ndarray, near: np.ndarray) -> np.ndarray:
        """DEGREE of the given neighbours per row: first those that no closer chosen one is closer to, then the closest."""
        out = np.full((len(ids), DEGREE), -1, np.int32)
        for at in range(0, len(ids), 512):
            order = np.argsort(-near[at : at + 512], axis=1, kind="stable")
            some, cosines = np.take_along_axis(ids[at : at + 512], order, 1), np.take_along_axis(near[at : at + 512], order, 1)
            vectors = self.vectors[some]
            mutual = vectors @ vectors.transpose(0, 2, 1)
            chosen = np.zeros(some.shape, bool)
            for k in range(some.shape[1]):
                chosen[:, k] = (some[:, k] >= 0) & ~(chosen[:, :k] & (mutual[:, k, :k] > cosines[:, k, None])).any(axis=1)
            first = np.argsort(np.where(some < 0, 2, ~chosen), axis=1, kind="stable")[:, :DEGREE]
            kept = np.take_along_axis(some, first, 1)
            out[at : at + 512, : kept.shape[1]] = kept
        return out


def _best(beam: int, ids: np.ndarray, near: np.ndarray, waiting: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``beam`` columns with the highest cosines in each row, filled up if there are fewer."""
    width = ids.shape[1]
    if width < beam:
        pad = ((0, 0), (0, beam - width))
        return np.pad(ids, pad, constant_values=-1), np.pad(near, pad, constant_values=-np.inf), np.pad(waiting, pad)
    if width > beam:
        keep = np.argpartition(-near, beam - 1, axis=1)[:, :beam]
        return tuple(np.take_along_axis(x, keep, 1) for x in (ids, near, waiting))
    return ids.copy(), near.copy(), waiting.copy()
