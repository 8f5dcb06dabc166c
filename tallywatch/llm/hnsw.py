"""Hierarchical navigable small-world (HNSW) inner product index (Malkov and Yashunin, 2018).

Nodes are numbered in random order, and each layer holds a prefix of the nodes in the layer below,
so node 0 is the entry point. Each layer is an adjacency array with a fixed number of neighbour
slots per node, padded with -1. Inserts and queries are vectorized over batches.
"""

from dataclasses import dataclass

import numpy as np

from tallywatch.llm.words import lengths_to_offsets

_BATCH_SIZE = 512


@dataclass(frozen=True)
class Graph:
    """HNSW graph for one shard: its vectors and adjacency layers, ordered bottom to top."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam_width: int) -> "Graph":
        """Build a graph, linking each node to ``degree`` of its top ``beam_width`` candidates."""
        graph = cls._unlinked(vectors, degree)
        start = 1
        for level, layer in reversed(list(enumerate(graph.layers))):
            while start < len(layer):
                end = min(2 * start, start + _BATCH_SIZE, len(layer))
                graph._insert(
                    np.arange(start, end, dtype=np.int32), level, degree, beam_width
                )
                start = end
        return graph

    @classmethod
    def from_flat(
        cls, vectors: np.ndarray, degree: int, neighbours: np.ndarray
    ) -> "Graph":
        """Reconstruct a graph from the neighbour array returned by :meth:`flat`."""
        graph = cls._unlinked(vectors, degree)
        for layer, slots in zip(graph.layers, graph._slots()[1]):
            layer[:] = neighbours[slots]
        return graph

    def flat(self) -> tuple[np.ndarray, np.ndarray]:
        """Flatten the graph into per-node offsets and a single neighbour array."""
        offsets, layer_slots = self._slots()
        neighbours = np.empty(offsets[-1], np.int32)
        for layer, slots in zip(self.layers, layer_slots):
            neighbours[slots] = layer
        return offsets, neighbours

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return the top ``beam_width`` nodes found per query, unordered and padded with -1."""
        queries = (queries / np.abs(queries).max(axis=1, keepdims=True)).astype(
            np.float32
        )
        nodes = np.zeros((len(queries), 1), np.int32)
        for level, layer in reversed(list(enumerate(self.layers))):
            nodes = self._search_layer(
                layer, queries, nodes, 1 if level else beam_width
            )
        return nodes

    @classmethod
    def _unlinked(cls, vectors: np.ndarray, degree: int) -> "Graph":
        layers = [np.full((len(vectors), 2 * degree), -1, np.int32)]
        while (size := len(layers[-1]) // degree) > 1:
            layers.append(np.full((size, degree), -1, np.int32))
        return cls((vectors / np.abs(vectors).max()).astype(np.float32), layers)

    def _slots(self) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return per-node offsets and each layer's indices into the flat neighbour array.

        A node's neighbours are stored contiguously, starting with the bottom layer.
        """
        slot_counts = np.zeros(len(self.vectors), np.int64)
        for layer in self.layers:
            slot_counts[: len(layer)] += layer.shape[1]
        offsets = lengths_to_offsets(slot_counts)
        layer_offsets = lengths_to_offsets([layer.shape[1] for layer in self.layers])
        return offsets, [
            offsets[: len(layer), None] + start + np.arange(layer.shape[1])
            for layer, start in zip(self.layers, layer_offsets)
        ]

    def _scores(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        inner_products = (self.vectors[nodes] @ queries[:, :, None])[:, :, 0]
        return np.where(nodes >= 0, inner_products, -np.inf)

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> np.ndarray:
        """Run best-first search until every node in each query's beam has been expanded."""
        results = np.pad(
            entry_points,
            [(0, 0), (0, beam_width - entry_points.shape[1])],
            constant_values=-1,
        )
        # The extra last column is a sentinel for unused slots (index -1).
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        active, nodes = np.arange(len(queries)), results.copy()
        visited[active[:, None], nodes] = True
        scores, is_open = self._scores(queries, nodes), nodes >= 0
        while len(active):
            rows = np.arange(len(active))
            best = np.where(is_open, scores, -np.inf).argmax(axis=1)
            is_open[rows, best] = False
            neighbours = layer[nodes[rows, best]]
            neighbours[visited[active[:, None], neighbours]] = -1
            visited[active[:, None], neighbours] = True

            scores = np.hstack([scores, self._scores(queries, neighbours)])
            top_indices = np.argpartition(scores, -beam_width, axis=1)[:, -beam_width:]
            top_indices = top_indices + rows[:, None] * scores.shape[1]
            scores, nodes = scores.take(top_indices), np.hstack(
                [nodes, neighbours]
            ).take(top_indices)
            is_open = np.hstack([is_open, neighbours >= 0]).take(top_indices)
            if not (still_active := is_open.any(axis=1)).all():
                results[active[~still_active]] = nodes[~still_active]
                active, queries, nodes, scores, is_open = (
                    values[still_active]
                    for values in (active, queries, nodes, scores, is_open)
                )
        return results

    def _insert(
        self, new_nodes: np.ndarray, top_level: int, degree: int, beam_width: int
    ) -> None:
        new_vectors = self.vectors[new_nodes]
        # Nodes in the same batch are not yet reachable in the graph, so compare them directly.
        inner_products = new_vectors @ new_vectors.T
        np.fill_diagonal(inner_products, -np.inf)
        batch_neighbours = new_nodes[
            np.argsort(-inner_products, axis=1)[:, : min(degree, len(new_nodes) - 1)]
        ]
        candidates = np.zeros((len(new_nodes), 1), np.int32)
        for level, layer in reversed(list(enumerate(self.layers))):
            candidates = self._search_layer(
                layer, new_vectors, candidates, 1 if level > top_level else beam_width
            )
            if level <= top_level:
                neighbours = self._diverse(
                    new_nodes, np.hstack([candidates, batch_neighbours]), degree
                )
                layer[new_nodes, :degree] = neighbours
                self._link_back(layer, np.repeat(new_nodes, degree), neighbours.ravel())

    def _link_back(
        self, layer: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> None:
        """Add reverse edges, reselecting the neighbours of any node that runs out of slots."""
        needs_edge = (targets >= 0) & (layer[targets] != sources[:, None]).all(axis=1)
        sources = sources[needs_edge]
        targets = targets[needs_edge]
        max_degree = layer.shape[1]
        order = np.lexsort(
            (-(self.vectors[sources] * self.vectors[targets]).sum(axis=1), targets)
        )
        nodes, start, row = np.unique(
            targets[order], return_index=True, return_inverse=True
        )
        column = (layer[nodes] >= 0).sum(axis=1)[row] + np.arange(len(row)) - start[row]
        width = min(column.max(initial=max_degree - 1) + 1, 2 * max_degree)
        candidates = np.pad(
            layer[nodes], [(0, 0), (0, width - max_degree)], constant_values=-1
        )
        candidates[row[column < width], column[column < width]] = sources[order][
            column < width
        ]
        overflow_rows = np.flatnonzero((candidates[:, max_degree:] >= 0).any(axis=1))
        for start in range(0, len(overflow_rows), _BATCH_SIZE):
            batch = overflow_rows[start : start + _BATCH_SIZE]
            candidates[batch, :max_degree] = self._diverse(
                nodes[batch], candidates[batch], max_degree
            )
        layer[nodes] = candidates[:, :max_degree]

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select each node's top ``count`` candidates using the HNSW diversity heuristic.

        Candidates closer to an already selected neighbour than to the node itself are ranked last.
        """
        scores = self._scores(self.vectors[nodes], candidates)
        order = np.argsort(-scores, axis=1)
        scores, candidates = (
            np.take_along_axis(values, order, 1) for values in (scores, candidates)
        )
        vectors = self.vectors[candidates]
        dominates = vectors @ vectors.transpose(0, 2, 1) > scores[:, None, :]
        is_dominated = candidates < 0
        for rank in range(candidates.shape[1] - 1):
            is_dominated[:, rank + 1 :] |= (
                dominates[:, rank, rank + 1 :] & ~is_dominated[:, rank, None]
            )
        return np.take_along_axis(
            candidates, np.argsort(is_dominated, 1, kind="stable")[:, :count], 1
        )
