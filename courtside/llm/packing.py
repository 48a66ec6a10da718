"""Pack documents into fixed-capacity training sequences, splitting only those that exceed the capacity.

Executors tokenize and split the documents and count the pieces per length. A plan of length patterns is fitted to that
histogram (see `packing_plan`), and the r-th piece of each length is assigned to the plan's r-th slot of that length.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    chunk_slices,
    concat_ranges,
)
from courtside.llm.byte_bpe import TEXT_CHUNK_BYTES, Encoder, Vocabulary
from courtside.llm.documents import doc_id, seeded_fraction, sanitized_text
from courtside.llm.numbering import rank_by_fraction
from courtside.llm.packing_plan import Pattern, plan_sequences
from courtside.operators.frames import create_small_dataframe
from courtside.sources.scratch import materialize


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int,
    end_id: int,
    *,
    with_ids: bool = True,
    seed: int = 0
) -> DataFrame:
    """Return one row per piece with the `split_into_pieces` columns, a zero-based `sequence_id` and an `offset`.

    Pieces are contiguous within a sequence, and `seed` determines which equal-length pieces share one. If `with_ids` is
    false, only the layout is materialized and shuffled. Every row is packed, including rows with a null or duplicate id.
    Other columns are ignored, and empty input produces empty output.
    """
    pieces_df = split_into_pieces(docs, vocabulary, capacity, end_id)
    pieces_df = materialize(pieces_df if with_ids else pieces_df.drop("ids"))

    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces_df.groupBy("length").count().collect():
        histogram[length] = count
    # The table size is bounded by the capacity: at most four patterns per length, each with few distinct lengths.
    placements_df = create_small_dataframe(
        docs.sparkSession,
        _iter_placements(plan_sequences(histogram)),
        "length bigint, first_rank bigint, end_rank bigint, first_sequence bigint, first_offset bigint, each bigint",
    )

    key_cols = ["doc_id", "piece", "start", "ids_crc32"]
    ranked_df = rank_by_fraction(
        pieces_df,
        F.col("length"),
        seeded_fraction(seed, *key_cols),
        key_cols,
        "among_equals",
    )
    rank = F.col("among_equals.rank")
    assigned_df = ranked_df.join(F.broadcast(placements_df), "length").filter(
        (rank >= placements_df.first_rank) & (rank < placements_df.end_rank)
    )
    return assigned_df.withColumn("nth", rank - F.col("first_rank")).select(
        *pieces_df.columns,
        F.expr("first_sequence + nth div each").alias("sequence_id"),
        F.expr("first_offset + nth % each * length").alias("offset"),
    )


def split_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split the result into pieces of at most `capacity` tokens.

    Returns `doc_id`, `piece`, `start`, `length`, `ids` and `ids_crc32`. Only a document's first piece may be shorter
    than `capacity`. Null or empty text yields just the end token. `ids` is a binary of little-endian 32-bit integers.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in chunk_slices(batch["text"], TEXT_CHUNK_BYTES)
        ):
            ids, doc_offsets = encoder.encode(chunk["text"])
            ids = np.insert(ids, doc_offsets[1:], end_id)
            doc_lengths = np.diff(doc_offsets) + 1
            n_pieces = -(-doc_lengths // capacity)
            row_indices = np.repeat(np.arange(len(doc_lengths)), n_pieces)
            piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
            piece_ends = (
                doc_lengths[row_indices]
                - (n_pieces[row_indices] - 1 - piece_indices) * capacity
            )
            piece_lengths = np.minimum(piece_ends, capacity)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_ends - piece_lengths,
                    "length": piece_lengths,
                    "ids": to_binary_array(ids, sizes_to_offsets(piece_lengths)),
                }
            )

    pieces_df = docs.select(doc_id(), sanitized_text().alias("text")).mapInArrow(
        tokenize_and_split,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )
    return pieces_df.withColumn("ids_crc32", F.crc32("ids"))


def assemble_sequences(pieces_df: DataFrame) -> DataFrame:
    """Concatenate packed pieces into `ids` per `sequence_id`, with `doc_ids` and `lengths` for the attention mask."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        pieces_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


def _iter_placements(plan: list[tuple[Pattern, int]]) -> Iterator[tuple[int, ...]]:
    """Yield each length in each pattern with its rank range, first sequence, first offset and pieces per sequence."""
    next_rank: Counter[int] = Counter()
    sequence_id = 0
    for pattern, count in plan:
        offset = 0
        for length, per_sequence in pattern:
            yield length, next_rank[length], next_rank[
                length
            ] + count * per_sequence, sequence_id, offset, per_sequence
            next_rank[length] += count * per_sequence
            offset += length * per_sequence
        sequence_id += count
