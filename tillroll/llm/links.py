"""Task-local edge reduction, to avoid emitting every pair in a group of duplicates."""

import numpy as np


class SpanningForest:
    """Accumulates edges between integer nodes and compacts them to about one per node, preserving connectivity."""

    def __init__(self, slack: int = 1 << 20):
        self._parts = [np.zeros((2, 0), np.int64)]
        self._slack, self._added = slack, 0

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        self._parts.append(np.stack([left, right]))
        self._added += len(left)
        if self._added > self._slack:
            self._parts, self._added = [self.stars()], 0

    def stars(self) -> np.ndarray:
        """Return a two-row array of non-root nodes and their roots. A root is the smallest node in its component."""
        nodes, edges = np.unique(
            np.concatenate(self._parts, axis=1), return_inverse=True
        )
        edges = edges.reshape(2, -1)
        roots = np.arange(len(nodes))
        while edges.size:
            np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
            while not np.array_equal(roots, grandparents := roots[roots]):
                roots = grandparents
            edges = roots[edges]
            edges = edges[:, edges[0] != edges[1]]
        star_edges = np.stack([nodes, nodes[roots]])
        return star_edges[:, star_edges[0] != star_edges[1]]
