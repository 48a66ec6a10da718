"""Helpers for processing Arrow batches of text within a task, in chunks of a few megabytes.

Ragged data is stored as a flat array plus `offsets`: segment i is `values[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from courtside.llm.documents import get_unused_column_name

CHUNK_BYTES = 2 << 20


def batch_udf(
    process_batches: Callable[[Iterator[pa.Array]], Iterator[Mapping]], schema: str
) -> Callable[[Column], Column]:
    """Create a struct-valued Arrow UDF. `process_batches` takes a task's batches and yields arrays keyed by field name."""
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def to_struct_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for result in process_batches(batches):
            yield pa.StructArray.from_arrays(
                [pa.array(result[f.name], f.type) for f in fields], fields=fields
            )

    return F.arrow_udf(to_struct_batches, return_type)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing existing columns with the same names."""
    temp_column = get_unused_column_name(df, "result")
    df = df.withColumn(temp_column, struct)
    return df.withColumns(
        {
            field: df[temp_column][field]
            for field in df.schema[temp_column].dataType.names
        }
    ).drop(temp_column)


def chunk_slices(texts: pa.Array, limit: int = CHUNK_BYTES) -> list[slice]:
    """Return consecutive slices of whole texts. A slice can exceed `limit` bytes only by its last text."""
    chunk_offsets = find_run_offsets(get_byte_buffer(texts)[1][:-1] // limit).tolist()
    return list(map(slice, chunk_offsets, chunk_offsets[1:]))


def chunks(batches: Iterator[pa.Array], limit: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    return (
        texts[row_slice]
        for texts in batches
        for row_slice in chunk_slices(texts, limit)
    )


def get_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of a string or binary array, along with its offsets."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data_buffer = texts.buffers()
    offset_dtype = (
        np.int64 if texts.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    offsets = np.frombuffer(offset_buffer, offset_dtype, texts.offset + len(texts) + 1)[
        texts.offset :
    ].astype(np.int64)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow array with one binary value per segment."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list array into values and offsets. Null lists are treated as empty."""
    return lists.flatten().to_numpy(zero_copy_only=False), sizes_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def flatten_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return a flat array of words with per-text offsets."""
    parts = pc.ascii_split_whitespace(texts)
    flat_parts = parts.flatten()
    is_word = np.diff(get_byte_buffer(flat_parts)[1]) > 0
    return (
        flat_parts.filter(is_word),
        sizes_to_offsets(is_word)[parts.offsets.to_numpy()],
    )


def dictionary_encode_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode the output of `flatten_words`, returning the dictionary, indices and per-text offsets."""
    words, offsets = flatten_words(texts)
    encoded = words.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(), offsets


def sizes_to_offsets(sizes) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive rows with equal keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to 0."""
    is_nonempty = np.diff(offsets) > 0
    nonempty_sums = np.add.reduceat(values, offsets[:-1][is_nonempty])
    totals = np.zeros(len(is_nonempty), nonempty_sums.dtype)
    totals[is_nonempty] = nonempty_sums
    return totals


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Map each zero-based node id to the lowest in its connected component, reducing a task's edges to star graphs."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        src, dst = roots[src], roots[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return roots
