"""Navigable small-world graphs over unit vectors, layer upon layer.

Each layer links its vectors to near ones in different directions and holds the
first share of the vectors below it, which are in random order. A search starts at
the top, walks towards the query and goes on one layer down. All queries of a call
move in step, so that each step is a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

LINKS = 16
LAYER_SHARE = 16
BUILD_BEAM = 32
BATCH = 512
# Queries that walk together share a table of the vectors that each has seen, of about so many bytes.
SEEN_BYTES = 1 << 23
STEPS_AT_ONCE = 4


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one in double precision, without overflow on the way."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _best(ids: np.ndarray, near: np.ndarray, count: int) -> tuple[np.ndarray, ...]:
    """Columns of the ``count`` nearest in each row."""
    if near.shape[1] <= count:
        return ids, near
    chosen = np.argpartition(-near, count - 1, axis=1)[:, :count]
    return np.take_along_axis(ids, chosen, 1), np.take_along_axis(near, chosen, 1)


class Graph:
    """Layers of neighbour lists; ``layers[0]`` has all vectors, each further one the first of them."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.vectors, self.layers = vectors, layers

    @classmethod
    def build(cls, vectors: np.ndarray) -> Graph:
        """A graph over unit vectors (float32) in random order."""
        sizes = [len(vectors)]
        while sizes[-1] > BATCH:
            sizes.append(sizes[-1] // LAYER_SHARE)
        graph = cls(vectors, [np.full((size, 2 * LINKS), -1, np.int32) for size in sizes])
        for level in range(len(sizes) - 1, -1, -1):
            for start in range(0, sizes[level], BATCH):
                graph._insert(level, start, min(start + BATCH, sizes[level]))
        return graph

    def _insert(self, level: int, start: int, stop: int) -> None:
        """Link the vectors from ``start`` to ``stop`` to those before them in the layer and to each other."""
        new = np.arange(start, stop)
        near = self.vectors[new] @ self.vectors[new].T
        np.fill_diagonal(near, -np.inf)
        ids, near = _best(np.broadcast_to(new, near.shape), near, BUILD_BEAM)
        if start:
            found, likeness = self.search(self.vectors[new], BUILD_BEAM, level)
            ids, near = np.hstack([ids, found]), np.hstack([near, likeness])
        chosen = self._spread(ids, near, LINKS)
        self.layers[level][new, :LINKS] = chosen
        # Links back. A vector whose list is full keeps the near ones in different directions.
        ends, origins = chosen.ravel(), np.repeat(new, LINKS)
        ends, origins = ends[ends >= 0], origins[ends >= 0]
        order = np.argsort(ends, kind="stable")
        ends, origins = ends[order], origins[order]
        nodes, first, counts = np.unique(ends, return_index=True, return_counts=True)
        for low in range(0, len(nodes), BATCH):
            own, many = slice(low, low + BATCH), min(counts[low:low + BATCH].max(), 4 * LINKS)
            place = np.arange(many)
            added = np.where(place < counts[own, None], origins[np.minimum(first[own, None] + place, len(origins) - 1)], -1)
            ids = np.hstack([self.layers[level][nodes[own]], added])
            near = np.where(ids < 0, -np.inf, np.einsum("nkd,nd->nk", self.vectors[ids], self.vectors[nodes[own]]))
            self.layers[level][nodes[own]] = self._spread(ids, near, 2 * LINKS)

    def _spread(self, ids: np.ndarray, near: np.ndarray, count: int) -> np.ndarray:
        """Up to ``count`` neighbours for each row: first those nearer to the row's vector than to any taken before, then the rest."""
        order = np.argsort(-near, axis=1, kind="stable")
        ids, near = np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)
        near = np.where((np.diff(ids, axis=1, prepend=-2) == 0) | (ids < 0), -np.inf, near)
        vectors = self.vectors[ids]
        between = np.matmul(vectors, vectors.transpose(0, 2, 1))
        apart = np.zeros(ids.shape, bool)
        for at in range(ids.shape[1]):
            hidden = (apart[:, :at] & (between[:, at, :at] > near[:, at, None])).any(axis=1)
            apart[:, at] = ~hidden & (near[:, at] > -np.inf)
        rank = np.where(near == -np.inf, 2, ~apart)
        order = np.argsort(rank, axis=1, kind="stable")[:, :count]
        taken = np.where(np.take_along_axis(rank, order, 1) < 2, np.take_along_axis(ids, order, 1), -1)
        return np.pad(taken, ((0, 0), (0, count - taken.shape[1])), constant_values=-1)

    def search(self, queries: np.ndarray, beam: int, level: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and cosines of up to ``beam`` near vectors for each query; -1 and minus infinity fill the rest."""
        entry = np.zeros((len(queries), 1), np.int64)
        for upper in range(len(self.layers) - 1, level, -1):
            ids, near = self._walk(queries, entry, 4, upper)
            entry = np.take_along_axis(ids, near.argmax(axis=1)[:, None], 1)
        return self._walk(queries, entry, beam, level)

    def _walk(self, queries: np.ndarray, entry: np.ndarray, beam: int, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Visit the neighbours of the nearest vectors in the beam until all in it have been visited."""
        links, rows = self.layers[level], np.arange(len(queries))
        seen = np.zeros((len(queries), len(links) + 1), bool)  # the last column stands for no neighbour
        seen[:, -1] = True
        ids = np.full((len(queries), beam), -1, np.int64)
        near = np.full(ids.shape, -np.inf, np.float32)
        fresh = np.zeros(ids.shape, bool)
        ids[:, :1], near[:, 0], fresh[:, 0] = entry, np.einsum("qd,qd->q", self.vectors[entry[:, 0]], queries), True
        seen[rows, entry[:, 0]] = True
        while len(rows):
            waiting = np.where(fresh[rows], near[rows], -np.inf)
            steps = min(STEPS_AT_ONCE, beam)
            best = np.argpartition(-waiting, steps - 1, axis=1)[:, :steps]
            some = np.take_along_axis(waiting, best, 1) > -np.inf
            going = some.any(axis=1)
            rows, best, some = rows[going], best[going], some[going]
            if not len(rows):
                break
            fresh[rows[:, None], best] = False
            next_ids = np.where(some[:, :, None], links[ids[rows[:, None], best]], -1).reshape(len(rows), -1)
            next_ids.sort(axis=1)
            new = ~seen[rows[:, None], next_ids] & (np.diff(next_ids, axis=1, prepend=-2) != 0)
            row, column = np.nonzero(new)
            node = next_ids[row, column]
            seen[rows[row], node] = True
            likeness = np.full(next_ids.shape, -np.inf, np.float32)
            likeness[row, column] = np.einsum("nd,nd->n", self.vectors[node], queries[rows[row]])
            joined = np.hstack([near[rows], likeness])
            kept = np.argpartition(-joined, beam - 1, axis=1)[:, :beam]
            ids[rows] = np.take_along_axis(np.hstack([ids[rows], next_ids]), kept, 1)
            near[rows] = np.take_along_axis(joined, kept, 1)
            fresh[rows] = np.take_along_axis(np.hstack([fresh[rows], new]), kept, 1)
        return np.where(near > -np.inf, ids, -1), near

    def within(self, queries: np.ndarray, least: float, beam: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query, vector) with a cosine of at least ``least``, for some queries at a time.

        A beam may be narrower than the group around a query, so the search goes
        on from every vector that is near enough until none is new.
        """
        together = max(1, SEEN_BYTES // (len(self.vectors) + 1))
        for start in range(0, len(queries), together):
            own = queries[start:start + together]
            ids, near = self.search(own, beam)
            row, column = np.nonzero(near >= least)
            node = ids[row, column].astype(np.int64)
            seen = np.zeros((len(own), len(self.vectors) + 1), bool)
            seen[:, -1] = True
            seen[row, node] = True
            found = [(row, node)]
            while len(row):
                following = []
                for low in range(0, len(row), 1 << 13):
                    part = slice(low, low + (1 << 13))
                    ends = self.layers[0][node[part]]
                    at, column = np.nonzero(~seen[row[part, None], ends])
                    reached = np.unique(row[part][at] * (len(self.vectors) + 1) + ends[at, column])
                    query, end = np.divmod(reached, len(self.vectors) + 1)
                    seen[query, end] = True
                    close = np.einsum("nd,nd->n", self.vectors[end], own[query]) >= least
                    following.append((query[close], end[close]))
                row, node = map(np.concatenate, zip(*following))
                found.append((row, node))
            row, node = map(np.concatenate, zip(*found))
            yield row + start, node


def audited_beam(graph: Graph, least: float, recall: float, queries: int = 256, beam: int = 16) -> int:
    """The first beam, doubled as needed, that finds the wanted share of what a full comparison finds.

    Queries are vectors from all over the graph, changed a little, as near-copies in
    other graphs are.
    """
    size, width = graph.vectors.shape
    noise = np.random.default_rng(size)
    chosen = graph.vectors[np.linspace(0, size - 1, min(size, queries)).astype(int)]
    shift = noise.standard_normal(chosen.shape)
    shift -= np.einsum("nd,nd->n", shift, chosen)[:, None] * chosen
    angles = noise.uniform(0, np.arccos(least), len(chosen))[:, None]
    length = np.maximum(np.linalg.norm(shift, axis=1, keepdims=True), 1e-30)
    asked = (np.cos(angles) * chosen + np.sin(angles) * shift / length).astype(np.float32)
    wanted = np.concatenate([(asked[at:at + 16] @ graph.vectors.T >= least).sum(axis=1) for at in range(0, len(asked), 16)])
    while beam < size:
        found = np.zeros(len(asked), np.int64)
        for row, _ in graph.within(asked, least, beam):
            found += np.bincount(row, minlength=len(asked))
        if np.mean(np.minimum(found, wanted)[wanted > 0] / wanted[wanted > 0]) >= recall:
            break
        beam *= 2
    return beam
