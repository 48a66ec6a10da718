"""Find candidate source documents for substring deduplication using a distributed index of word windows.

Indexing every window would shuffle several times the corpus size, so there are two passes. A window's anchor
(minimizer) is the minimum hash of its half-window n-grams. Identical windows have the same anchor and adjacent windows
usually share one, so indexing the anchors is cheap and filters out most text. The second pass indexes only windows
whose anchor occurs in at least two documents.

Entries are shuffled as one packed binary value per text chunk and key bucket. Each chunk emits a key only for its
lowest document id and links its other documents to that one, so very common passages do not skew the buckets. Lookup
results are packed the same way and shuffled back, bucketed by document id.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from xxhash import xxh3_64_intdigest

from courtside.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    chunk_slices,
    concat_ranges,
    get_byte_buffer,
    find_run_offsets,
)

# A window's word offset within its document.
_POSITION_DTYPE = np.dtype("<u4")
_ENTRY_DTYPE = np.dtype([("key", "<u8"), ("doc_id", "<i8"), ("place", _POSITION_DTYPE)])
_PACKED_SCHEMA = "bucket bigint, entries binary"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Anchor collisions only cause a few extra windows to be indexed, so anchors are limited to this many values per bucket.
_ANCHORS_PER_BUCKET = 1 << 25


def find_candidate_segments(docs: DataFrame, window: int, buckets: int) -> DataFrame:
    """Return candidate segments: `doc_id`, a lower `source_id`, and the word range (`start`, `end`) to parse against it.

    Every window that also occurs in a document with a lower id is covered by a segment for one such document. `docs`
    must have no nulls in `doc_id` or `text`, and a deterministic order within partitions so that a retried task
    produces the same chunks.
    """

    def index_and_match(
        rows: DataFrame,
        entries_of: Callable,
        match_fn: Callable[[np.ndarray], np.ndarray],
    ) -> GroupedData:
        def match_bucket(bucket: pa.Table) -> pa.Table:
            matches = match_fn(_unpack(bucket))
            return _pack_entries(
                matches,
                matches["doc_id"].view(np.uint64) * _HASH_MULTIPLIER >> np.uint64(32),
                buckets,
            )

        bucketed = rows.mapInArrow(
            partial(_bucket_entries, entries_of=entries_of, buckets=buckets),
            _PACKED_SCHEMA,
        )
        return (
            bucketed.groupBy("bucket")
            .applyInArrow(match_bucket, _PACKED_SCHEMA)
            .groupBy("bucket")
        )

    anchor_matches = index_and_match(
        docs,
        partial(_build_anchor_entries, window=window, buckets=buckets),
        _filter_shared_entries,
    )
    candidate_positions = anchor_matches.applyInArrow(
        _group_positions_by_document, "doc_id bigint, places binary"
    )
    candidate_docs = docs.join(candidate_positions, "doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    window_matches = index_and_match(
        candidate_docs,
        partial(_build_window_entries, window=window),
        _match_earlier_documents,
    )
    return window_matches.applyInArrow(
        lambda bucket: _merge_windows_into_segments(bucket, window),
        "doc_id bigint, source_id bigint, start bigint, end bigint",
    )


class _Windows:
    """Sliding word windows over a batch of documents, grouped into consecutive runs that share an anchor."""

    def __init__(self, rows: pa.RecordBatch, length: int) -> None:
        texts = rows["text"].cast(pa.binary()).to_pylist()
        word_hashes = [
            np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)
            for text in texts
        ]
        word_counts = np.array([len(hashes) for hashes in word_hashes])
        self.words = np.concatenate([*word_hashes, np.zeros(length, np.uint64)])
        self.word_bounds = sizes_to_offsets(word_counts)
        self._doc_ids = rows["doc_id"].to_numpy()

        window_counts = np.maximum(word_counts - length + 1, 0)
        self.starts = concat_ranges(self.word_bounds[:-1], window_counts)
        self._rows = np.repeat(np.arange(len(texts)), window_counts)
        ngram_size = max(length // 2, 1)
        ngram_hashes = _hash_sequences(
            [
                self.words[i : len(self.words) - ngram_size + i]
                for i in range(ngram_size)
            ]
        )
        min_hashes = reduce(
            np.minimum,
            (
                ngram_hashes[i : i + self.word_bounds[-1]]
                for i in range(length - ngram_size + 1)
            ),
        )
        self.anchors = min_hashes[self.starts]
        self.runs = find_run_offsets(self.anchors, self._rows)

    def entries(self, window_indices: np.ndarray, keys: np.ndarray) -> np.ndarray:
        entries = np.empty(len(window_indices), _ENTRY_DTYPE)
        row_indices = self._rows[window_indices]
        entries["key"], entries["doc_id"] = keys, self._doc_ids[row_indices]
        entries["place"] = self.starts[window_indices] - self.word_bounds[row_indices]
        return entries


def _build_anchor_entries(
    rows: pa.RecordBatch, window: int, buckets: int
) -> np.ndarray:
    windows = _Windows(rows, window)
    run_starts = windows.runs[:-1]
    return windows.entries(
        run_starts,
        windows.anchors[run_starts] % np.uint64(buckets * _ANCHORS_PER_BUCKET),
    )


def _build_window_entries(rows: pa.RecordBatch, window: int) -> np.ndarray:
    windows = _Windows(rows, window)
    data, offsets = get_byte_buffer(rows["places"])
    shared_starts = data.view(_POSITION_DTYPE) + np.repeat(
        windows.word_bounds[:-1], np.diff(offsets) // _POSITION_DTYPE.itemsize
    )
    is_shared = np.isin(windows.starts[windows.runs[:-1]], shared_starts, kind="table")
    window_indices = concat_ranges(
        windows.runs[:-1][is_shared], np.diff(windows.runs)[is_shared]
    )
    starts = windows.starts[window_indices]
    return windows.entries(
        window_indices,
        _hash_sequences(windows.words[starts + i] for i in range(window)),
    )


def _hash_sequences(columns) -> np.ndarray:
    return reduce(
        lambda acc, column: (acc ^ (acc >> np.uint64(29))) * _HASH_MULTIPLIER + column,
        columns,
    )


def _bucket_entries(
    batches: Iterator[pa.RecordBatch],
    entries_of: Callable[[pa.RecordBatch], np.ndarray],
    buckets: int,
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in chunk_slices(batch["text"])
    ):
        entries, min_ids, max_ids = _with_min_max_doc_ids(entries_of(chunk))
        # Documents that share a key within the chunk are grouped under a separate key, salted with their minimum id.
        salted = entries[min_ids != max_ids]
        salted["key"] = _hash_sequences(
            [salted["key"], min_ids[min_ids != max_ids].view(np.uint64)]
        )
        entries = np.concatenate([entries[entries["doc_id"] == min_ids], salted])
        yield from _pack_entries(entries, entries["key"], buckets).to_batches()


def _filter_shared_entries(entries: np.ndarray) -> np.ndarray:
    """Return entries whose key occurs in at least two documents. Keys are zeroed, as they are no longer needed."""
    entries, min_ids, max_ids = _with_min_max_doc_ids(entries)
    entries["key"] = 0
    return entries[min_ids != max_ids]


def _match_earlier_documents(entries: np.ndarray) -> np.ndarray:
    """Return entries whose key occurs in a document with a lower id, replacing the key with the lowest such id."""
    entries, min_ids, _ = _with_min_max_doc_ids(entries)
    entries["key"] = min_ids.view(np.uint64)
    return entries[entries["doc_id"] > min_ids]


def _group_positions_by_document(bucket: pa.Table) -> pa.Table:
    matches = _unpack(bucket)
    order = np.lexsort([matches["place"], matches["doc_id"]])
    doc_ids = matches["doc_id"][order]
    positions = matches["place"][order]
    offsets = find_run_offsets(doc_ids)
    return pa.table(
        {"doc_id": doc_ids[offsets[:-1]], "places": to_binary_array(positions, offsets)}
    )


def _merge_windows_into_segments(bucket: pa.Table, window: int) -> pa.Table:
    """Merge nearby matched windows into segments for each document and source."""
    matches = _unpack(bucket)
    matches = matches.take(
        np.lexsort([matches["place"], matches["key"], matches["doc_id"]])
    )
    positions = matches["place"].astype(np.int64)
    offsets = find_run_offsets(
        matches["doc_id"],
        matches["key"],
        np.cumsum(np.diff(positions, prepend=0) > 2 * window),
    )
    first, last = offsets[:-1], offsets[1:] - 1
    return pa.table(
        {
            "doc_id": matches["doc_id"][first],
            "source_id": matches["key"][first].view(np.int64),
            "start": positions[first],
            "end": positions[last] + window,
        }
    )


def _with_min_max_doc_ids(
    entries: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the entries sorted by key, along with the minimum and maximum document id for each entry's key."""
    entries = entries.take(np.argsort(entries["key"]))
    offsets = find_run_offsets(entries["key"])
    min_ids, max_ids = (
        ufunc.reduceat(entries["doc_id"], offsets[:-1])
        for ufunc in (np.minimum, np.maximum)
    )
    return (
        entries,
        np.repeat(min_ids, np.diff(offsets)),
        np.repeat(max_ids, np.diff(offsets)),
    )


def _pack_entries(entries: np.ndarray, hashes: np.ndarray, buckets: int) -> pa.Table:
    """Serialize entries into one row per bucket, transposed into byte planes so that unused bytes compress well."""
    bucket_ids = (hashes % np.uint64(buckets)).astype(np.int64)
    # Sorting by document id within each bucket further improves compression.
    order = np.argsort(bucket_ids << 32 | entries["doc_id"] & 0xFFFFFFFF)
    entry_bytes = entries.take(order).view(np.uint8).reshape(-1, _ENTRY_DTYPE.itemsize)
    offsets = find_run_offsets(bucket_ids[order])
    byte_planes = pa.array(
        [entry_bytes[start:end].T.tobytes() for start, end in pairwise(offsets)],
        pa.binary(),
    )
    return pa.table({"bucket": bucket_ids[order[offsets[:-1]]], "entries": byte_planes})


def _unpack(bucket: pa.Table) -> np.ndarray:
    byte_planes = [
        np.frombuffer(packed, np.uint8).reshape(_ENTRY_DTYPE.itemsize, -1)
        for packed in bucket["entries"].to_pylist()
    ]
    return (
        np.ascontiguousarray(np.concatenate(byte_planes, axis=1).T)
        .view(_ENTRY_DTYPE)
        .ravel()
    )
