"""Relative Lempel-Ziv parsing (Kuruppu, Puglisi and Zobel, 2010) of word sequences against one indexed block."""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np

# Big-endian, so that bytewise comparison matches the lexicographic order of word id sequences.
_SYMBOL = np.dtype(">u4")
# Only bounds the cost of one comparison; a longer match is continued by the next factor.
_LOOKAHEAD = 4096


class ReferenceBlock:
    """Documents sorted by id, concatenated as word ids and indexed with a suffix array."""

    def __init__(
        self, doc_ids: np.ndarray, words: np.ndarray, offsets: np.ndarray
    ) -> None:
        # Symbol 0 is reserved as the document terminator, so no factor can cross a document boundary.
        self._symbols = np.insert(words + 1, offsets[1:], 0).astype(_SYMBOL)
        self._bytes = self._symbols.tobytes()
        self._suffixes = suffix_array(self._symbols)
        self._doc_ids = doc_ids.tolist()
        self._doc_starts = offsets + np.arange(len(offsets))

    def long_factors(
        self, words: np.ndarray, doc_id: int, min_length: int
    ) -> Iterator[tuple[int, int]]:
        """Yield (start, end) of each greedy factor of at least `min_length` words from documents with a lower id.

        A plain greedy parse resumes at the end of a factor, so it can miss a match that starts inside that factor and
        extends beyond it. This parse instead resumes at the first window that crosses the boundary, so the factors
        cover exactly the words that belong to some match of `min_length` words.
        """
        symbols = (words + 1).astype(_SYMBOL)
        search_end = self._doc_starts[bisect_left(self._doc_ids, doc_id)]
        start = 0
        while start + min_length <= len(symbols):
            length = self._longest_match(
                symbols[start : start + min_length + _LOOKAHEAD], search_end, min_length
            )
            if length:
                yield start, start + length
            start += max(length - min_length, 0) + 1

    def _longest_match(
        self, query: np.ndarray, search_end: int, min_length: int
    ) -> int:
        """Return the length of the longest `query` prefix starting before `search_end`, or 0 if below `min_length`."""
        prefix = query[:min_length].tobytes()
        read_prefix = self._reader(min_length)
        suffixes = self._suffixes.data
        low = bisect_left(suffixes, prefix, key=read_prefix)
        if low == len(suffixes) or read_prefix(suffixes[low]) != prefix:
            return 0
        matches = self._suffixes[
            low : bisect_right(suffixes, prefix, low, key=read_prefix)
        ]
        matches = matches[matches < search_end]
        # The suffixes are sorted, so the longest match is adjacent to the insertion point of `query`.
        insertion_point = bisect_left(
            matches.data, query.tobytes(), key=self._reader(len(query))
        )
        return max(
            (
                self._common_length(query, position)
                for position in matches[
                    max(insertion_point - 1, 0) : insertion_point + 1
                ]
            ),
            default=0,
        )

    def _reader(self, length: int):
        buffer, itemsize = self._bytes, _SYMBOL.itemsize
        return lambda position: buffer[
            position * itemsize : (position + length) * itemsize
        ]

    def _common_length(self, query: np.ndarray, position: int) -> int:
        reference = self._symbols[position : position + len(query)]
        mismatches = reference != query[: len(reference)]
        return int(mismatches.argmax()) if mismatches.any() else len(reference)


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied."""
    size = len(symbols)
    order = np.arange(size)
    tied = np.arange(size)
    rank = np.zeros(size + 1, np.int64)
    keys, prefix_length = symbols.astype(np.int64), 1
    while len(tied):
        key_order = np.argsort(keys)
        order[tied] = order[tied][key_order]
        is_group_start = np.diff(keys[key_order], prepend=-1) != 0
        rank[order[tied]] = np.maximum.accumulate(np.where(is_group_start, tied, 0)) + 1
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        keys = (
            rank[order[tied]] * (size + 1)
            + rank[np.minimum(order[tied] + prefix_length, size)]
        )
        prefix_length *= 2
    return order
