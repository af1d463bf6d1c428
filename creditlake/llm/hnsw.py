"""A hierarchical navigable small-world graph over unit vectors, in numpy.

Searches and insertions run for many vectors at a time: each step expands the best open
nodes of every query's beam at once.
"""

from __future__ import annotations

import numpy as np

LINKS = 16
TOGETHER = 256


class Graph:
    """``layers``: (members, neighbours) from the bottom up; a missing neighbour is -1."""

    def __init__(self, vectors: np.ndarray, layers: list[tuple[np.ndarray, np.ndarray]]):
        self.vectors, self.layers = vectors, layers

    @classmethod
    def build(cls, vectors: np.ndarray, beam: int = 48, seed: int = 0) -> Graph:
        order = np.random.default_rng(seed).permutation(len(vectors))
        graph = cls(vectors, [])
        sizes = [len(order)]
        while sizes[-1] > 4 * LINKS:
            sizes.append(sizes[-1] // LINKS)
        for size in reversed(sizes):  # the top layer first, as it gives entries to those below
            members = order[:size]
            near = np.full((len(vectors), LINKS), -1, np.int32)
            at = 0
            while at < size:
                new = members[at:at + min(max(at, 4 * LINKS), 4 * TOGETHER)]
                graph._insert(near, members[:at], new, beam)
                at += len(new)
            graph.layers.insert(0, (members, near))
        return graph

    def _insert(self, near: np.ndarray, old: np.ndarray, new: np.ndarray, beam: int) -> None:
        # Candidates are the nodes that a search finds and the nearest of those that arrive together.
        v = self.vectors
        alike = v[new] @ v[new].T
        np.fill_diagonal(alike, -2)
        best = np.argsort(-alike, axis=1)[:, :min(beam, len(new) - 1)]
        found = new[best]
        if len(old):
            start = self.descend(v[new]) if self.layers else np.repeat(old[:1], len(new))
            found = np.concatenate([found, self._beam(v[new], near, start, beam)[0]], axis=1)
        near[new] = self._spread(new, found)
        a, b = np.repeat(new, LINKS), near[new].ravel()
        a, b = a[b >= 0], b[b >= 0]
        order = np.lexsort((-np.einsum("ij,ij->i", v[a], v[b]), b))
        a, b = a[order], b[order]
        ends, first = np.unique(b, return_index=True)
        if len(ends):
            place = np.arange(len(b)) - np.repeat(first, np.diff([*first, len(b)]))
            back = np.full((len(ends), LINKS), -1, np.int32)
            few = place < LINKS
            back[np.searchsorted(ends, b[few]), place[few]] = a[few]
            near[ends] = self._spread(ends, np.concatenate([near[ends], back], axis=1))

    def _spread(self, nodes: np.ndarray, found: np.ndarray) -> np.ndarray:
        """Up to LINKS of the nodes found for each node: near ones, but not all in one direction."""
        out = np.full((len(nodes), LINKS), -1, np.int32)
        for at in range(0, len(nodes), TOGETHER):
            own, ids = nodes[at:at + TOGETHER], np.sort(found[at:at + TOGETHER], axis=1)
            ids[:, 1:][ids[:, 1:] == ids[:, :-1]] = -1
            ids[ids == own[:, None]] = -1
            to = np.where(ids >= 0, np.einsum("nkd,nd->nk", self.vectors[ids], self.vectors[own]), -3)
            order = np.argsort(-to, axis=1)
            ids, to = np.take_along_axis(ids, order, 1), np.take_along_axis(to, order, 1)
            between = np.matmul(self.vectors[ids], self.vectors[ids].transpose(0, 2, 1))
            chosen = np.zeros(ids.shape, bool)
            for k in range(ids.shape[1]):
                hidden = (chosen & (between[:, k] > to[:, k, None])).any(axis=1)
                chosen[:, k] = (ids[:, k] >= 0) & ~hidden & (chosen.sum(axis=1) < LINKS)
            # Free places go to the nearest of the others.
            order = np.argsort(np.where(chosen, 0, np.where(ids >= 0, 1, 2)), axis=1, kind="stable")[:, :LINKS]
            out[at:at + TOGETHER, :order.shape[1]] = np.take_along_axis(ids, order, 1)
        return out

    def descend(self, queries: np.ndarray) -> np.ndarray:
        """A node of the lowest layer near each query."""
        top = self.layers[-1][0]
        at = top[np.argmax(queries @ self.vectors[top].T, axis=1)]
        for _, near in reversed(self.layers[:-1]):
            at = self._beam(queries, near, at, 4)[0][:, 0]
        return at

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest nodes found for each query and their cosines, best first; -1 for none."""
        return self._beam(queries, self.layers[0][1], self.descend(queries), beam)

    def _beam(self, queries: np.ndarray, near: np.ndarray, start: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        parts = [self._beam_part(queries[k:k + TOGETHER], near, start[k:k + TOGETHER], beam) for k in range(0, len(queries), TOGETHER)]
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])

    def _beam_part(self, queries, near, start, beam):
        n, row = len(queries), np.arange(len(queries))[:, None]
        ids, cosine = np.full((n, beam), -1, np.int32), np.full((n, beam), -3, np.float32)
        ids[:, 0], cosine[:, 0] = start, np.einsum("nd,nd->n", self.vectors[start], queries)
        seen, closed = np.zeros((n, len(self.vectors) + 1), bool), ids < 0
        seen[row[:, 0], start], seen[:, -1] = True, True
        while not closed.all():
            pick = np.argsort(closed, axis=1, kind="stable")[:, :4]  # beams are sorted, so these are the best open nodes
            expand = np.where(np.take_along_axis(closed, pick, 1), -1, np.take_along_axis(ids, pick, 1))
            np.put_along_axis(closed, pick, True, 1)
            more = np.where(expand[:, :, None] >= 0, near[expand], -1).reshape(n, -1)
            more = np.sort(more, axis=1)
            more[:, 1:][more[:, 1:] == more[:, :-1]] = -1
            more[seen[row, more]] = -1
            seen[row, more] = True
            r, c = np.nonzero(more >= 0)
            to = np.full(more.shape, -3, np.float32)
            to[r, c] = np.einsum("nd,nd->n", self.vectors[more[r, c]], queries[r])
            ids, cosine = np.concatenate([ids, more], axis=1), np.concatenate([cosine, to], axis=1)
            closed = np.concatenate([closed, more < 0], axis=1)
            order = np.argsort(-cosine, axis=1, kind="stable")[:, :beam]
            ids, cosine, closed = (np.take_along_axis(x, order, 1) for x in (ids, cosine, closed))
        return ids, cosine
