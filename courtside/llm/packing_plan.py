"""Compute a sequence packing plan from the histogram of piece lengths alone.

The method is the least-squares histogram packing of Krell et al., "Efficient Sequence Packing without
Cross-contamination" (2021). Its cost is roughly cubic in the sequence length and independent of the corpus size.
"""

from collections import Counter

import numpy as np

# The contents of a sequence, as (piece length, piece count) pairs.
Pattern = tuple[tuple[int, int], ...]

# A pattern that would reduce the residual by fewer than this many pieces has little effect on the rounded counts.
_MIN_GAIN = 0.05


def plan_sequences(histogram: np.ndarray) -> list[tuple[Pattern, int]]:
    """Return (pattern, repeat count) pairs that together provide exactly `histogram[n]` slots of length n.

    The last index of the histogram is the capacity of a sequence. There are at most four patterns per length.
    """
    remaining = histogram.astype(np.int64)
    patterns = enumerate_full_patterns(remaining)
    selected, repeats = fit_repeat_counts(patterns, remaining)

    # Round down so that short pieces remain to pack with the leftover long ones. Counts are also capped, because an
    # inexact fit may require more pieces than are available.
    counts = np.floor(repeats + 1e-6).astype(np.int64)
    for index in np.argsort(-counts, kind="stable"):
        lengths, per_sequence = np.unique(
            np.trim_zeros(patterns[selected[index]]), return_counts=True
        )
        counts[index] = min(counts[index], *(remaining[lengths] // per_sequence))
        remaining[lengths] -= counts[index] * per_sequence

    fitted_patterns = (
        tuple(Counter(np.trim_zeros(pattern).tolist()).items())
        for pattern in patterns[selected]
    )
    return [
        (pattern, count)
        for pattern, count in zip(fitted_patterns, counts.tolist())
        if count
    ] + best_fit(remaining)


def enumerate_full_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return all combinations of up to three observed lengths that sum to capacity, as descending zero-padded rows."""
    capacity = len(histogram) - 1
    middle, shortest = (
        grid.ravel() for grid in np.indices((capacity // 2 + 1, capacity // 3 + 1))
    )
    patterns = np.column_stack([capacity - middle - shortest, middle, shortest])
    patterns = patterns[(patterns[:, 0] >= middle) & (middle >= shortest)]
    return patterns[((histogram[patterns] > 0) | (patterns == 0)).all(axis=1)]


def fit_repeat_counts(
    patterns: np.ndarray, histogram: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the histogram by non-negative least squares and return active pattern indices and fractional repeat counts.

    Uses the Lawson-Hanson active set method. It selects at most one pattern per length, so little is lost in rounding.
    The inverse Gram matrix is updated as patterns enter and leave the active set, to avoid a full solve at each step.
    """
    n_bins = len(histogram)
    target = np.concatenate([[0.0], histogram[1:]])
    pattern_columns = np.ascontiguousarray(patterns.T)
    # Of the many exact fits, prefer one with few pieces per sequence: it converges fastest and rounds best.
    gain_weights = np.count_nonzero(patterns, axis=1) ** -2.0
    inverse_gram = _InverseGram(n_bins)
    active = np.zeros(0, np.int64)
    repeats = np.zeros(0)
    squared_error = np.inf

    def count_slots(pattern_indices: np.ndarray, counts: np.ndarray) -> np.ndarray:
        lengths = patterns[pattern_indices].ravel()
        return np.bincount(lengths, np.repeat(counts, 3) * (lengths > 0), n_bins)

    while len(patterns):
        residual = target - count_slots(active, repeats)
        gains = gain_weights * sum(
            residual.take(lengths) for lengths in pattern_columns
        )
        best_index = gains.argmax(keepdims=True)
        # The squared error decreases at every step until floating-point error dominates.
        if gains[best_index] < _MIN_GAIN or residual @ residual >= squared_error:
            break
        squared_error = residual @ residual
        column = count_slots(best_index, np.ones(1))
        if not inverse_gram.add(column[patterns[active]].sum(axis=1), column @ column):
            break
        active = np.append(active, best_index)
        repeats = np.append(repeats, 0.0)

        while True:
            step = inverse_gram.solve(
                (target - count_slots(active, repeats))[patterns[active]].sum(axis=1)
            )
            infeasible = np.flatnonzero(repeats + step < 0)
            if not len(infeasible):
                repeats += step
                break
            # Step until the first count reaches zero, then remove that pattern from the active set.
            step_limits = repeats[infeasible] / -step[infeasible]
            drop_index = infeasible[step_limits.argmin()]
            repeats = np.maximum(repeats + step_limits.min() * step, 0)
            inverse_gram.replace_by_last(drop_index)
            active[drop_index], repeats[drop_index] = active[-1], repeats[-1]
            active, repeats = active[:-1], repeats[:-1]
    return active, repeats


def best_fit(histogram: np.ndarray) -> list[tuple[Pattern, int]]:
    """Run best-fit decreasing bin packing on the histogram, filling sequences with identical contents in bulk."""
    capacity = len(histogram) - 1
    by_free_space: list[list[tuple[Pattern, int]]] = [[] for _ in range(capacity)] + [
        [((), int(histogram.sum()))]
    ]
    for length in range(capacity, 0, -1):
        remaining = int(histogram[length])
        while remaining:
            free_space = next(
                space for space in range(length, capacity + 1) if by_free_space[space]
            )
            pattern, count = by_free_space[free_space].pop()
            per_sequence = min(free_space // length, remaining)
            n_filled = min(count, remaining // per_sequence)
            if n_filled < count:
                by_free_space[free_space].append((pattern, count - n_filled))
            by_free_space[free_space - per_sequence * length].append(
                ((*pattern, (length, per_sequence)), n_filled)
            )
            remaining -= per_sequence * n_filled
    return [entry for bucket in by_free_space[:capacity] for entry in bucket]


class _InverseGram:
    """The inverse Gram matrix of a changing set of columns, stored in factored form as `root @ root.T`."""

    def __init__(self, max_columns: int) -> None:
        self._space = np.zeros((max_columns, max_columns))
        self._root = self._space[:0, :0]

    def solve(self, vector: np.ndarray) -> np.ndarray:
        return self._root @ (vector @ self._root)

    def add(self, dot_products: np.ndarray, squared_norm: float) -> bool:
        """Append a column given its dot products with the others and itself. Return False if linearly dependent."""
        size = len(dot_products)
        coefficients = self.solve(dot_products)
        schur_complement = squared_norm - dot_products @ coefficients
        if schur_complement < 1e-9:
            return False
        self._root = self._space[: size + 1, : size + 1]
        self._root[size] = 0
        self._root[:, size] = np.append(-coefficients, 1) / np.sqrt(schur_complement)
        return True

    def replace_by_last(self, index: int) -> None:
        """Drop column `index` and move the last column into its position.

        A Householder reflection zeroes the dropped column's row of the root except for the last entry, so the root can
        then be truncated.
        """
        reflector = self._root[index].copy()
        reflector[-1] += np.copysign(np.linalg.norm(reflector), reflector[-1])
        self._root[index] = self._root[-1]
        self._root -= np.outer(
            self._root @ reflector, reflector * (2 / (reflector @ reflector))
        )
        self._root = self._root[:-1, :-1]
