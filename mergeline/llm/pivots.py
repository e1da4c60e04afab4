"""Link near-duplicate fingerprints within a task using pivot-based candidate pruning.

By the triangle inequality, the difference between two fingerprints' distances to any pivot is a
lower bound on their distance. Pairs whose bound exceeds the maximum distance are pruned, and only
the remaining candidates are verified by exact Hamming distance. There are no false negatives.
"""

import numpy as np

from mergeline.llm.hashing import mix64

N_PIVOTS = 16


def compute_pivot_distances(fingerprints: np.ndarray) -> np.ndarray:
    """Return the Hamming distance of each fingerprint (row) to each fixed random pivot (column)."""
    pivots = mix64(np.arange(N_PIVOTS, dtype=np.uint64))
    return np.bitwise_count(fingerprints[:, None] ^ pivots).astype(np.int8)


def find_spanning_edges(
    buckets: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges with the same connected components as the near-duplicate pairs in each bucket.

    There are fewer edges than fingerprints, regardless of cluster density.
    """
    unique_fps, nodes = np.unique(fingerprints, return_inverse=True)
    distances = compute_pivot_distances(unique_fps)[nodes]
    sort_idx = np.lexsort((distances[:, 0], buckets))
    buckets = buckets[sort_idx]
    nodes = nodes[sort_idx]
    distances = distances[sort_idx]
    roots = np.arange(len(unique_fps))

    # Compare each row with later rows in its bucket until the first pivot's bound rules them out.
    active_idx = np.arange(len(nodes))
    for offset in range(1, len(nodes)):
        active_idx = active_idx[active_idx + offset < len(nodes)]
        active_idx = active_idx[buckets[active_idx + offset] == buckets[active_idx]]
        active_idx = active_idx[
            distances[active_idx + offset, 0] - distances[active_idx, 0] <= max_distance
        ]
        if not len(active_idx):
            break
        candidates = active_idx[
            roots[nodes[active_idx]] != roots[nodes[active_idx + offset]]
        ]
        candidates = candidates[
            np.abs(distances[candidates] - distances[candidates + offset]).max(axis=1)
            <= max_distance
        ]
        left = nodes[candidates]
        right = nodes[candidates + offset]
        is_match = (
            np.bitwise_count(unique_fps[left] ^ unique_fps[right]) <= max_distance
        )
        roots = _union_components(roots, left[is_match], right[is_match])

    is_non_root = roots != np.arange(len(unique_fps))
    return unique_fps[is_non_root], unique_fps[roots[is_non_root]]


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union ``left`` and ``right`` pairwise and return the smallest node in each node's component."""
    while (roots[left] != roots[right]).any():
        edge_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while not np.array_equal(compressed_roots := roots[roots], roots):
            roots = compressed_roots
    return roots
