"""Burkhard-Keller trees (BK-trees) over 64-bit fingerprints, built and searched level by level.

A tree is stored as two arrays. `nodes` holds the fingerprints in breadth-first order. `edges[k]` is
`parent * 65 + distance` for node k + 1, where the distance is the Hamming distance to the parent. As a result, `edges`
is sorted, and a node's children within any distance range are contiguous.
"""

import numpy as np

from courtside.llm.batches import concat_ranges

_DISTANCES = 65


def build_tree(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build `nodes` and `edges` from a non-empty array of distinct unsigned fingerprints."""
    nodes = fingerprints[:1]
    edges = np.zeros(0, np.int64)
    pending = fingerprints[1:]
    parents = np.zeros(len(fingerprints) - 1, np.int64)
    while len(pending):
        edge_keys = parents * _DISTANCES + np.bitwise_count(pending ^ nodes[parents])
        # The first fingerprint per edge key becomes the child node. The rest are inserted into its subtree.
        new_edges, first_indices, child_indices = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        parents = np.delete(len(nodes) + child_indices, first_indices)
        nodes = np.concatenate([nodes, pending[first_indices]])
        edges = np.concatenate([edges, new_edges])
        pending = np.delete(pending, first_indices)
    return nodes, edges


def search_tree(
    nodes: np.ndarray, edges: np.ndarray, probes: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all (probe, node) pairs within Hamming distance `radius`, as two parallel arrays of fingerprints.

    By the triangle inequality, a subtree can only contain a match if its edge distance is within `radius` of the
    probe's distance to the parent.
    """
    edge_offsets = np.searchsorted(edges, np.arange(len(nodes) * _DISTANCES + 1))
    node_indices = np.zeros(len(probes), np.int64)
    matched_probes = [probes[:0]]
    matched_nodes = [nodes[:0]]
    while len(probes):
        distance = np.bitwise_count(probes ^ nodes[node_indices]).astype(np.int64)
        is_match = distance <= radius
        matched_probes.append(probes[is_match])
        matched_nodes.append(nodes[node_indices[is_match]])
        edge_starts = edge_offsets[
            node_indices * _DISTANCES + np.maximum(distance - radius, 0)
        ]
        edge_counts = (
            edge_offsets[
                node_indices * _DISTANCES
                + np.minimum(distance + radius + 1, _DISTANCES)
            ]
            - edge_starts
        )
        probes = np.repeat(probes, edge_counts)
        node_indices = concat_ranges(edge_starts + 1, edge_counts)
    return np.concatenate(matched_probes), np.concatenate(matched_nodes)
