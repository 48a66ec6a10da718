"""Deduplicate substrings across documents using relative Lempel-Ziv parsing.

Source documents are partitioned into reference blocks of a few megabytes, each indexed by a suffix array. Documents
are greedily factorized against the blocks at the word level; factors of at least `window` words are the duplicate
spans (see `lempel_ziv`).

Parsing every document against every block would be quadratic in corpus size and yield mostly literals. Instead, an
index of window hashes (see `window_directory`) routes to each block only the segments for which it can supply a long
factor, producing the same spans as a full parse. Heavily duplicated sources are replicated across blocks in proportion
to their load. The texts are shuffled once, and every step reuses that shuffle.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest

from courtside.llm.batches import batch_udf, chunk_slices, dictionary_encode_words
from courtside.llm.documents import (
    doc_id,
    get_unused_column_name,
    sanitized_text,
    replace_text,
)
from courtside.llm.lempel_ziv import ReferenceBlock
from courtside.llm.window_directory import find_candidate_segments
from courtside.operators.joins import lookup_join
from courtside.session import get_shuffle_partitions

# A document segment to parse against a source. The digest distinguishes texts that share an id.
_SEGMENT_SCHEMA = pa.schema(
    {
        "source_id": pa.int64(),
        "doc_id": pa.int64(),
        "digest": pa.binary(),
        "start": pa.int64(),
        "text": pa.string(),
    }
)
_SPAN_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "digest": pa.binary(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_REPEATS_SCHEMA = "n_words bigint, n_removed bigint, spans array<struct<start: bigint, end: bigint>>, new_text string"
# The window index needs less memory per corpus byte than a reference block does.
_BLOCKS_PER_BUCKET = 3
# Rough estimate, used only to balance load across blocks.
_BYTES_PER_WORD = 8


def find_repeats(
    docs: DataFrame, window: int = 13, block_bytes: int = 4 << 20
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_removed`, removed `spans` (word offsets, end exclusive) and `kept_text` per row.

    Words are split on ASCII whitespace and compared exactly. A word is removed if it is part of `window` consecutive
    words that also occur in the original text of a document with a lower id. First occurrences and repeats within a
    single document are therefore kept. The remaining text keeps its spacing, and null text is treated as empty. Rows
    with the same id are not deduplicated against each other, and rows with null ids are neither deduplicated nor used
    as sources. Other columns are ignored.

    `block_bytes` is the number of corpus bytes per reference block; it affects task memory but not the result.
    """
    with_repeats = _with_repeats(docs.select("doc_id", "text"), window, block_bytes)
    kept_text = F.coalesce("repeats.new_text", "text").alias("kept_text")
    return with_repeats.select(
        "doc_id", "repeats.n_words", "repeats.n_removed", "repeats.spans", kept_text
    )


def remove_repeats(
    docs: DataFrame, window: int = 13, block_bytes: int = 4 << 20
) -> DataFrame:
    """Remove the spans found by `find_repeats` from `text`, which may leave it empty.

    All rows and columns are preserved. Rows without duplicate spans are unchanged, including those with null text.
    """
    new_text_col = get_unused_column_name(docs, "new_text")
    with_repeats = _with_repeats(docs, window, block_bytes)
    row = F.col("row").withField("text", F.when(F.isnotnull("row.text"), F.col("text")))
    restored = with_repeats.select(row.alias("row"), "repeats").select(
        "row.*", F.col("repeats.new_text").alias(new_text_col)
    )
    return replace_text(restored, F.col(new_text_col)).drop(new_text_col)


def _with_repeats(docs: DataFrame, window: int, block_bytes: int) -> DataFrame:
    """Return `doc_id`, `text`, a `repeats` struct, and a `row` struct holding the input row with its text cleared."""
    if window < 1:
        raise ValueError("a window has at least one word")
    row = F.struct(docs["*"]).withField("text", F.when(F.isnotnull("text"), ""))
    prepared = docs.select(doc_id(), sanitized_text().alias("text"), row.alias("row"))
    corpus_bytes = (
        docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    )
    num_blocks = max(
        get_shuffle_partitions(docs.sparkSession), corpus_bytes // block_bytes
    )

    # Rename around the repartition: Spark removes same-name aliases in only some branches, which prevents shuffle reuse.
    partitioned = (
        prepared.filter(F.isnotnull("doc_id"))
        .toDF("id", "text", "row")
        .repartition("id")
        .toDF(*prepared.columns)
    )
    spans = _find_duplicate_spans(partitioned, window, num_blocks, block_bytes)
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.collect_list(F.struct("digest", "start", "end")).alias("spans")
    )
    with_spans = partitioned.join(spans_by_doc, "doc_id", "left").unionByName(
        prepared.filter(F.isnull("doc_id")), allowMissingColumns=True
    )
    return with_spans.select(
        *prepared.columns, _remove_row_spans(F.struct("*")).alias("repeats")
    )


def _find_duplicate_spans(
    docs: DataFrame, window: int, num_blocks: int, block_bytes: int
) -> DataFrame:
    """Find all factors of at least `window` words. Each step reads every column of `docs` so its shuffle is reused."""
    num_buckets = max(
        get_shuffle_partitions(docs.sparkSession), num_blocks // _BLOCKS_PER_BUCKET
    )
    candidates = find_candidate_segments(
        docs.sortWithinPartitions("doc_id", "text"), window, num_buckets
    )
    estimated_bytes = F.sum(F.col("end") - F.col("start")) * _BYTES_PER_WORD
    replica_counts = candidates.groupBy("source_id").agg(
        F.ceil(estimated_bytes / block_bytes).alias("copies")
    )

    candidates_by_doc = candidates.groupBy("doc_id").agg(
        F.collect_list(F.struct("source_id", "start", "end")).alias("leads")
    )
    segments = docs.join(candidates_by_doc, "doc_id").mapInArrow(
        _extract_segments,
        "source_id bigint, doc_id bigint, digest binary, start bigint, text string",
    )
    segments = lookup_join(segments, replica_counts, ["source_id"]).withColumn(
        "copy", F.pmod(F.xxhash64("doc_id"), "copies")
    )

    sources = docs.join(
        replica_counts.withColumnRenamed("source_id", "doc_id"), "doc_id"
    ).mapInArrow(
        lambda batches: (
            batch.select(["doc_id", "text", "copies"]) for batch in batches
        ),
        "doc_id bigint, text string, copies bigint",
    )
    replica_idx = F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy")
    sources = sources.select("*", F.col("doc_id").alias("source_id"), replica_idx)

    block = F.pmod(F.xxhash64("source_id", "copy"), F.lit(num_blocks)).alias("block")
    block_inputs = segments.unionByName(sources, allowMissingColumns=True).select(
        block, "doc_id", "digest", "start", "text"
    )
    return block_inputs.groupBy("block").applyInArrow(
        lambda table: _factorize_block(table, window),
        "doc_id bigint, digest binary, start bigint, end bigint",
    )


def _extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in chunk_slices(batch["text"])
    ):
        segments = []
        for row in chunk.select(["doc_id", "text", "leads"]).to_pylist():
            text = row["text"].encode()
            words = text.split()
            doc_key = {"doc_id": row["doc_id"], "digest": xxh3_64_digest(text)}
            for candidate in row["leads"]:
                segments.append(
                    candidate
                    | doc_key
                    | {"text": b" ".join(words[candidate["start"] : candidate["end"]])}
                )
        yield pa.RecordBatch.from_pylist(segments, _SEGMENT_SCHEMA)


def _factorize_block(table: pa.Table, window: int) -> pa.Table:
    """Index the block's source documents (rows with a null `start`) and factorize the other rows against them."""
    table = table.sort_by(
        [("start", "ascending"), ("doc_id", "ascending")], null_placement="at_start"
    )
    num_sources = table["start"].null_count
    _, words, offsets = dictionary_encode_words(table["text"].combine_chunks())
    block = ReferenceBlock(
        table["doc_id"].to_numpy()[:num_sources],
        words[: offsets[num_sources]],
        offsets[: num_sources + 1],
    )
    spans = [
        segment | {"start": segment["start"] + start, "end": segment["start"] + end}
        for segment, (word_start, word_end) in zip(
            table.drop("text")[num_sources:].to_pylist(),
            pairwise(offsets[num_sources:]),
        )
        for start, end in block.long_factors(
            words[word_start:word_end], segment["doc_id"], window
        )
    ]
    return pa.Table.from_pylist(spans, _SPAN_SCHEMA)


def _remove_row_spans(row: Column) -> Column:
    def remove_spans(batches: Iterator[pa.Array]) -> Iterator[dict]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in chunk_slices(batch.field("text"))
        ):
            texts = chunk.field("text").cast(pa.binary()).to_pylist()
            spans = chunk.field("spans").to_pylist()
            yield dict(
                zip(
                    ("n_words", "n_removed", "spans", "new_text"),
                    zip(*map(_remove_text_spans, texts, spans)),
                )
            )

    return batch_udf(remove_spans, _REPEATS_SCHEMA)(row)


def _remove_text_spans(
    text: bytes, spans: list[dict] | None
) -> tuple[int, int, list[tuple[int, int]], bytes | None]:
    byte_values = np.frombuffer(b" " + text, np.uint8)
    is_space = (byte_values == 0x20) | ((byte_values >= 0x09) & (byte_values <= 0x0D))
    word_starts = np.flatnonzero(is_space[:-1] > is_space[1:])

    digest, merged = xxh3_64_digest(text), []
    for start, end in sorted(
        (span["start"], span["end"]) for span in spans or () if span["digest"] == digest
    ):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    if not merged:
        return len(word_starts), 0, [], None

    byte_offsets = [
        0,
        *np.append(word_starts, len(text))[np.ravel(merged)].tolist(),
        len(text),
    ]
    new_text = b"".join(
        text[start:end] for start, end in zip(byte_offsets[::2], byte_offsets[1::2])
    )
    new_text = new_text.rstrip() if merged[-1][1] == len(word_starts) else new_text
    return len(word_starts), sum(end - start for start, end in merged), merged, new_text
