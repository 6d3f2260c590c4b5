"""Brute-force reference implementations shared by the operator tests."""

import numpy as np


def find_connected_components(adjacency: np.ndarray) -> list[int]:
    """Label each node of a symmetric adjacency matrix with the smallest node index in its connected component."""
    labels = np.arange(len(adjacency))
    while not np.array_equal(
        labels, next_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1)
    ):
        labels = next_labels
    return labels.tolist()
