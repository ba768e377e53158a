"""Connected components of a graph that fits in one task."""

from __future__ import annotations

import numpy as np


def label_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node ID in its connected component.

    Nodes are ``0 .. n_nodes - 1``, and each ``(src[i], dst[i])`` pair is an undirected edge.
    """
    parent = np.arange(n_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        src, dst = parent[src], parent[dst]
        unmerged = src != dst
        src, dst = src[unmerged], dst[unmerged]
    return parent
