"""A k-d tree over NumPy arrays, used to partition space into cells for Spark shuffles and to search within a cell."""

import numpy as np

_POINTS_PER_LEAF = 128
_PROBES_PER_BLOCK = 1024


class KdTree:
    """Splits at the median of the highest-variance axis until each leaf has at most `leaf_size` distinct points."""

    def __init__(self, points: np.ndarray, leaf_size: int) -> None:
        # A node's children are at `_lower` and `_lower + 1`; a leaf has axis -1.
        members, nodes = [np.arange(len(points))], []
        for indices in members:
            subset = points[indices]
            if len(indices) <= leaf_size or not np.ptp(subset, axis=0).any():
                nodes.append((-1, 0.0, 0))
                continue
            axis = int(
                np.argmax(
                    np.where(np.ptp(subset, axis=0) > 0, subset.var(axis=0), -1.0)
                )
            )
            values, counts = np.unique(subset[:, axis], return_counts=True)
            split_value = values[
                np.argmin(np.abs(np.cumsum(counts[:-1]) - len(indices) / 2))
            ]
            nodes.append((axis, split_value, len(members)))
            members += [
                indices[subset[:, axis] <= split_value],
                indices[subset[:, axis] > split_value],
            ]
        self._axis, self._cut, self._lower = map(np.array, zip(*nodes))

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf that contains each point."""
        point_idx, leaves = self.leaves_within(points, np.full(len(points), -1.0))
        return leaves[np.argsort(point_idx)]

    def leaves_within(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (point index, leaf) arrays covering each point's own leaf and every other leaf within its radius."""
        point_idx = np.arange(len(points))
        node = np.zeros(len(points), dtype=int)
        offsets = np.zeros_like(points)
        matches = [(point_idx[:0], node[:0])]
        while len(point_idx):
            is_internal = self._axis[node] >= 0
            matches.append((point_idx[~is_internal], node[~is_internal]))
            point_idx = point_idx[is_internal]
            node = node[is_internal]
            offsets = offsets[is_internal]
            split_offset = points[point_idx, self._axis[node]] - self._cut[node]
            # Per-axis offset from the point to the bounding box on the far side of the split.
            far_offsets = offsets.copy()
            far_offsets[np.arange(len(point_idx)), self._axis[node]] = split_offset
            crosses_split = np.sqrt(sum(np.square(far_offsets.T))) <= radii[point_idx]
            near_child = self._lower[node] + (split_offset > 0)
            far_child = self._lower[node] + (split_offset <= 0)
            point_idx = np.concatenate([point_idx, point_idx[crosses_split]])
            node = np.concatenate([near_child, far_child[crosses_split]])
            offsets = np.concatenate([offsets, far_offsets[crosses_split]])
        return tuple(map(np.concatenate, zip(*matches)))


def compute_search_radii(
    points: np.ndarray, queries: np.ndarray, count: int
) -> np.ndarray:
    """Return a radius per query point that contains at least `count` points, or infinity if there are too few."""
    radii = np.full(len(queries), -1.0)
    # The first pass gets an upper bound from the query's own leaf; the second tightens it using all leaves in range.
    for _ in range(2):
        query_idx, _, distances, ranks = nearest(points, queries, radii, count)
        radii = np.full(len(queries), np.inf)
        radii[query_idx[ranks == count]] = distances[ranks == count]
    return radii


def nearest(
    points: np.ndarray, queries: np.ndarray, radii: np.ndarray, count: int
) -> tuple[np.ndarray, ...]:
    """Find each query's `count` nearest points in the leaves within its radius, breaking ties by lowest index.

    Returns four arrays with one entry per neighbour: query index, point index, distance and 1-based rank.
    """
    tree = KdTree(points, _POINTS_PER_LEAF)
    members = _group_by_label(np.arange(len(points)), tree.leaf_of(points))
    candidates = []
    for leaf, leaf_queries in _group_by_label(
        *tree.leaves_within(queries, radii)
    ).items():
        indices = members[leaf]
        kth = min(count, len(indices)) - 1
        for block in np.array_split(
            leaf_queries, 1 + len(leaf_queries) // _PROBES_PER_BLOCK
        ):
            dists = np.sqrt(
                sum(
                    np.subtract.outer(*axis) ** 2
                    for axis in zip(queries[block].T, points[indices].T)
                )
            )
            rows, columns = np.nonzero(dists <= np.partition(dists, kth)[:, [kth]])
            candidates.append((block[rows], indices[columns], dists[rows, columns]))

    query_idx, point_idx, distances = map(np.concatenate, zip(*candidates))
    order = np.lexsort((point_idx, distances, query_idx))
    ranks = (
        1 + np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
    )
    top_k = order[ranks <= count]
    return query_idx[top_k], point_idx[top_k], distances[top_k], ranks[ranks <= count]


def _group_by_label(items: np.ndarray, labels: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(labels, kind="stable")
    unique_labels, starts = np.unique(labels[order], return_index=True)
    return dict(zip(unique_labels, np.split(items[order], starts[1:])))
