"""Detect near-duplicate documents using SimHash and an exact search over sharded BK-trees.

Fingerprints are deduplicated first, so exact duplicates add no search cost. The 64 bits are split into
`max_distance + 1` bands. Fingerprints within that Hamming distance match on at least one band, so sharding by each
band colocates every matching pair in some shard. Each shard has one size-bounded tree, or several if it is large, and
every tree is joined to all probes in its shard. Spark broadcasts the trees when their measured size allows and
shuffles them otherwise, so no single machine has to hold all fingerprints.
"""

from collections.abc import Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from courtside.llm.batches import batch_udf, chunks, find_component_roots
from courtside.llm.bk_tree import build_tree, search_tree
from courtside.llm.documents import (
    doc_id,
    document_key,
    get_unused_column_name,
    sanitized_text,
)
from courtside.operators.components import connected_components
from courtside.operators.joins import lookup_join
from courtside.sources.scratch import materialize

_HASH_SEED = 42
_HASH_BATCH_SIZE = 65_535


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of non-null text: the bits set in more than half of its shingles' XXH64 hashes.

    ASCII letters are lowercased, words are split on ASCII whitespace, and repeated shingles count each time. Text with
    fewer than `shingle_words` words forms a single shingle, and text with no words has fingerprint 0.
    """

    def fingerprint_batches(batches: Iterator[pa.Array]) -> Iterator[dict]:
        for texts in chunks(batches):
            fingerprints = b"".join(
                _compute_fingerprint(value, shingle_words)
                for value in texts.cast(pa.binary()).to_pylist()
            )
            yield {"fingerprint": np.frombuffer(fingerprints, np.int64)}

    return batch_udf(fingerprint_batches, "fingerprint bigint")(text)["fingerprint"]


def group_by_simhash(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    tree_size: int = 2048,
) -> DataFrame:
    """Group near-duplicates, returning `doc_id`, `key`, `fingerprint`, `root` and `component_id` for each row.

    Groups are connected components of fingerprints within Hamming distance `max_distance`. `root` is the group's
    minimum fingerprint and `component_id` its minimum document id. Null and empty texts have fingerprint 0 and are
    matched normally. Duplicate rows are preserved. Rows with null ids are also grouped, and `component_id` is null
    only if every id in the group is null. Other columns are ignored.
    """
    fingerprint = simhash(sanitized_text(), shingle_words).alias("fingerprint")
    fingerprints = materialize(
        docs.select(doc_id(), document_key().alias("key"), fingerprint)
    )
    links = find_fingerprint_links(
        fingerprints.select("fingerprint"), max_distance, tree_size
    )
    roots = connected_components(links, "one", "other").toDF("fingerprint", "root")

    with_root = lookup_join(fingerprints, roots, ["fingerprint"], "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    return lookup_join(
        with_root,
        with_root.groupBy("root").agg(F.min("doc_id").alias("component_id")),
        ["root"],
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one unchanged row per `group_by_simhash` group, choosing the lowest id with nulls last."""
    key_col = get_unused_column_name(docs, "key")
    row_number_col = get_unused_column_name(docs, "nth")
    first_key = F.min(F.struct(F.isnull("doc_id"), "key"))["key"]
    canonical_keys = (
        group_by_simhash(docs, shingle_words, max_distance)
        .groupBy("root")
        .agg(first_key.alias(key_col))
    )
    numbered = docs.withColumn(key_col, document_key()).withColumn(
        row_number_col,
        F.row_number().over(Window.partitionBy(key_col).orderBy(key_col)),
    )
    # The canonical keys are unique. An inner join is not pushed below the window and reuses its shuffle.
    return (
        numbered.filter(F.col(row_number_col) == 1)
        .join(canonical_keys.select(key_col), key_col)
        .drop(key_col, row_number_col)
    )


def find_fingerprint_links(
    fingerprints: DataFrame, max_distance: int, tree_size: int = 2048
) -> DataFrame:
    """Return edges (`one`, `other`) between near-duplicate `fingerprint` values.

    The edges have the same connected components as the graph of all pairs within Hamming distance `max_distance`.
    Each search reduces its matches to star graphs, so a dense group produces about one edge per member.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("the distance must be from 0 to 63 bits")
    num_shards = 2 * fingerprints.count() // tree_size + 1
    band_offsets = [64 * band // (max_distance + 1) for band in range(max_distance + 2)]
    bands = [
        F.shiftrightunsigned(F.shiftleft("fingerprint", low), 64 - high + low)
        for low, high in pairwise(band_offsets)
    ]
    shard = F.explode(
        F.array(
            *(
                F.pmod(F.xxhash64(bits), F.lit(num_shards)) + i * num_shards
                for i, bits in enumerate(bands)
            )
        )
    )
    sharded = fingerprints.distinct().select("fingerprint", shard.alias("shard"))

    part_counts = sharded.groupBy("shard").agg(
        F.ceil(F.count("*") / tree_size).alias("parts")
    )
    with_part = lookup_join(sharded, part_counts, ["shard"]).withColumn(
        "part", F.pmod(F.xxhash64("shard", "fingerprint"), "parts")
    )
    tree_members = with_part.groupBy("shard", "part").agg(
        F.sort_array(F.collect_list("fingerprint")).alias("members")
    )
    tree = batch_udf(_build_trees, "nodes binary, edges binary")("members")
    trees = materialize(
        tree_members.select("shard", "part", tree.alias("tree")).select(
            "shard", "part", "tree.*"
        )
    )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in zip(*batch.columns)):
            nodes, edges, probes = (
                np.frombuffer(value.as_py(), np.uint64) for value in row
            )
            src, dst = search_tree(nodes, edges.view(np.int64), probes, max_distance)
            vertices, endpoints = np.unique(
                np.stack([src, dst])[:, src != dst].view(np.int64), return_inverse=True
            )
            if len(vertices):
                yield pa.record_batch(
                    {
                        "one": vertices,
                        "other": vertices[
                            find_component_roots(len(vertices), *endpoints)
                        ],
                    }
                )

    probes = trees.select(
        "shard", F.col("part").alias("probe_part"), F.col("nodes").alias("probes")
    )
    searches = (
        lookup_join(probes, trees, ["shard"])
        .filter("probe_part <= part")
        .repartition("shard", "part", "probe_part")
    )
    return searches.select("nodes", "edges", "probes").mapInArrow(
        search_batches, "one bigint, other bigint"
    )


def _build_trees(batches: Iterator[pa.Array]) -> Iterator[dict]:
    for batch in batches:
        trees = [
            build_tree(members.values.to_numpy().view(np.uint64)) for members in batch
        ]
        yield {
            "nodes": [nodes.tobytes() for nodes, _ in trees],
            "edges": [edges.tobytes() for _, edges in trees],
        }


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()
