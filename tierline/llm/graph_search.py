"""A hierarchical navigable small-world graph over unit vectors, in numpy.

Nodes are linked to near ones in several layers. Each layer holds a fraction of the
nodes below it, so a search crosses the whole graph in the upper ones and looks
closely in the lowest. Searches and insertions take many vectors at once.
"""

from __future__ import annotations

import numpy as np

#: Vectors that are searched for or inserted together.
BLOCK = 1024


class Graph:
    """Unit vectors, one to a row, and each layer's links, filled up with -1.

    ``order`` gives the rows' original places: a layer's nodes are the first rows.
    """

    def __init__(self, vectors: np.ndarray, order: np.ndarray, layers: list[np.ndarray]):
        self.vectors, self.order, self.layers = vectors, order, layers

    @classmethod
    def build(cls, vectors: np.ndarray, links: int = 16, beam: int = 48) -> Graph:
        """Insert all vectors; equal input gives equal graphs."""
        draw = np.random.default_rng(len(vectors))
        levels = (-np.log(1 - draw.random(len(vectors))) / np.log(links)).astype(int)
        order = np.argsort(-levels, kind="stable")
        graph = cls(np.ascontiguousarray(vectors[order]), order, [])
        for level in range(levels.max(initial=0), -1, -1):
            graph._add_layer(int((levels >= level).sum()), links, beam)
        return graph

    def _add_layer(self, size: int, links: int, beam: int) -> None:
        """Link the first ``size`` nodes below the layers there are."""
        layer = np.full((size, 2 * links), -1, np.int32)
        done = 0
        while done < size:
            new = np.arange(done, min(size, done + BLOCK))
            rows = self.vectors[new]
            among = rows @ rows.T
            np.fill_diagonal(among, -np.inf)
            near = np.argsort(-among, axis=1)[:, :beam]
            sims = np.take_along_axis(among, near, axis=1)
            near = np.where(np.isfinite(sims), new[near], -1)
            if done:
                starts = self._descend(rows)
                found, found_sims = self._beam(rows, layer, np.where(starts < done, starts, 0), beam)
                near, sims = np.concatenate([near, found], axis=1), np.concatenate([sims, found_sims], axis=1)
            layer[new, :links] = chosen = self._spread(near, sims, links)
            self._link_back(layer, new, chosen, links)
            done += len(new)
        self.layers.append(layer)

    def _spread(self, near: np.ndarray, sims: np.ndarray, links: int) -> np.ndarray:
        """For each row, near nodes in different directions, then the nearest of the others."""
        best = np.argsort(-sims, axis=1, kind="stable")[:, : 3 * links]
        near, sims = np.take_along_axis(near, best, axis=1), np.take_along_axis(sims, best, axis=1)
        found = self.vectors[near]
        between = found @ found.transpose(0, 2, 1)
        kept = np.zeros(near.shape, bool)
        for i in range(near.shape[1]):
            nearer = (between[:, i] > sims[:, i, None]) & kept
            kept[:, i] = ~nearer.any(axis=1) & (kept.sum(axis=1) < links)
        first = np.argsort(np.where(near < 0, 2, ~kept), axis=1, kind="stable")[:, :links]
        chosen = np.take_along_axis(near, first, axis=1)
        return np.pad(chosen, ((0, 0), (0, links - chosen.shape[1])), constant_values=-1)

    def _link_back(self, layer: np.ndarray, new: np.ndarray, chosen: np.ndarray, links: int) -> None:
        """Link the chosen nodes to the new ones; nodes without room choose again."""
        row, place = np.nonzero(chosen >= 0)
        source, target = new[row], chosen[row, place]
        fresh = ~(layer[target] == source[:, None]).any(axis=1)
        source, target = source[fresh], target[fresh]
        sims = np.einsum("ij,ij->i", self.vectors[source], self.vectors[target])
        by_target = np.lexsort((-sims, target))
        source, target = source[by_target], target[by_target]
        rank = np.arange(len(target)) - np.searchsorted(target, target)
        # A node takes the nearest of those that chose it; the others still link to it.
        source, target, rank = (x[rank < 2 * links] for x in (source, target, rank))
        free = (layer >= 0).sum(axis=1)[target] + rank
        full = np.unique(target[free >= layer.shape[1]])
        fits = ~np.isin(target, full)
        layer[target[fits], free[fits]] = source[fits]
        for at in range(0, len(full), BLOCK):
            nodes = full[at : at + BLOCK]
            more = np.full((len(nodes), 2 * links), -1, np.int64)
            mine = np.isin(target, nodes)
            more[np.searchsorted(nodes, target[mine]), rank[mine]] = source[mine]
            near = np.concatenate([layer[nodes], more], axis=1)
            sims = np.einsum("ijk,ik->ij", self.vectors[near], self.vectors[nodes])
            layer[nodes] = -1
            layer[nodes, :links] = self._spread(near, np.where(near < 0, -np.inf, sims), links)

    def _descend(self, queries: np.ndarray, layers: int | None = None) -> np.ndarray:
        """The node nearest to each query as far as the upper layers tell."""
        nodes = np.zeros(len(queries), np.int64)
        for layer in self.layers[:layers]:
            nodes = self._beam(queries, layer, nodes, 4)
            nodes = np.take_along_axis(nodes[0], nodes[1].argmax(axis=1)[:, None], axis=1)[:, 0]
        return nodes

    def _beam(self, queries: np.ndarray, layer: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest nodes met for each query, in no order, and their similarities.

        The nearest node whose links weren't followed yet is next, until none is left.
        """
        nodes = np.full((len(queries), width), -1, np.int64)
        sims = np.full(nodes.shape, -np.inf, queries.dtype)
        waiting = np.zeros(nodes.shape, bool)
        nodes[:, 0], waiting[:, 0] = starts, True
        sims[:, 0] = np.einsum("ij,ij->i", queries, self.vectors[starts])
        active = np.arange(len(queries))
        while len(active):
            mine, near_to = nodes[active], sims[active]
            at = np.where(waiting[active], near_to, -np.inf).argmax(axis=1)
            waiting[active, at] = False
            near = layer[mine[np.arange(len(active)), at]].astype(np.int64)
            new = np.matmul(self.vectors[near], queries[active][:, :, None])[:, :, 0]
            # What fell out of the beam is too far to come back, so only the beam is searched for repeats.
            worth = (near >= 0) & (new > near_to.min(axis=1)[:, None])
            row, place = np.nonzero(worth)
            worth[row, place] = ~(mine[row] == near[row, place][:, None]).any(axis=1)
            changed = worth.any(axis=1)
            rows = active[changed]
            if len(rows):
                every = np.concatenate([near_to[changed], np.where(worth, new, -np.inf)[changed]], axis=1)
                best = np.argpartition(-every, width - 1, axis=1)[:, :width]
                sims[rows] = np.take_along_axis(every, best, axis=1)
                nodes[rows] = np.take_along_axis(np.concatenate([mine[changed], near[changed]], axis=1), best, axis=1)
                waiting[rows] = np.take_along_axis(np.concatenate([waiting[rows], worth[changed]], axis=1), best, axis=1)
                # Places that were filled with nothing must not count as nodes.
                nodes[rows] = np.where(np.isfinite(sims[rows]), nodes[rows], -1)
            active = active[waiting[active].any(axis=1)]
        return nodes, sims

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """About the ``width`` nearest rows for each query, in no order, and their similarities.

        Missing ones are -1, with a similarity of minus infinity.
        """
        return self._beam(queries, self.layers[-1], self._descend(queries, -1), width)
