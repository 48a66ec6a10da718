"""Near-duplicate vector detection using random-hyperplane LSH (Charikar, 2002), exact cosines and connected components.

In each hash table, the signs of a vector's projections determine its bucket. Cosine similarities are computed per
bucket as matrix products, and a pair is counted only in the first table where it collides. Pairs are never shuffled:
each task returns a link count per vector and one edge to the lowest id in that vector's local component.

Identical vectors are deduplicated before hashing. Near-duplicates cause bucket skew, but all vectors within half the
threshold angle of a pivot are linked by the triangle inequality, so such a clique is counted without pairwise
comparisons. Oversized buckets are then split into parts, and the tiles (pairs of parts) are distributed across tasks.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.batches import (
    to_list_array,
    batch_udf,
    flatten_list_array,
    find_component_roots,
)
from courtside.operators.components import connected_components
from courtside.operators.joins import lookup_join
from courtside.sources.scratch import materialize

_MIN_SIGNATURE_BITS = 8
_TARGET_BUCKET_SIZE = 256
_BUCKET_KEYS = ["dimensions", "table", "signature"]


def group_similar_embeddings(
    embeddings_df: DataFrame,
    min_cosine: float = 0.95,
    *,
    miss_probability: float = 1e-4,
    part_size: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Group near-duplicate embeddings, returning one row per `vec_id` with `n_links`, `component_id` and `kept`.

    `component_id` is the lowest id in the connected component, and `kept` is true for the row with that id.

    Two `embedding` values are linked if their double-precision cosine similarity is at least `min_cosine`. There are
    no false positives. At any table size, a pair at the threshold is missed with `miss_probability`, and more similar
    pairs far less often. Null, empty and zero vectors and those with null or non-finite elements are never linked, nor
    are vectors of different lengths. For duplicate ids, the greatest valid vector is used. Rows with a null id collapse
    into one row with no links and a null component, which is not kept. Other columns are ignored.
    """
    is_float32 = dict(embeddings_df.dtypes).get("embedding") == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_valid = F.forall(vector, lambda x: F.abs(x) < math.inf) & F.exists(
        vector, lambda x: x != 0
    )
    vectors_df = embeddings_df.groupBy(
        F.col("vec_id").cast("bigint").alias("vec_id")
    ).agg(F.max(F.when(is_valid & F.isnotnull("vec_id"), vector)).alias("vector"))
    digest = F.when(F.isnotnull("vector"), F.unhex(F.md5(F.to_json("vector"))))
    vectors_df = materialize(vectors_df.withColumn("digest", digest))
    n_bits, n_tables = choose_lsh_params(
        vectors_df.count(), min_cosine, miss_probability
    )

    distinct_df = materialize(
        vectors_df.filter(F.isnotnull("digest"))
        .groupBy("digest", "vector")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
        .withColumns(
            {
                "dimensions": F.size("vector"),
                "signatures": _compute_signatures(
                    F.col("vector"), n_bits, n_tables, seed
                ),
            }
        )
    )
    cliques_df = materialize(_find_cliques(distinct_df, min_cosine, part_size))
    distinct_df = distinct_df.join(cliques_df, "node", "left").withColumn(
        "clique", F.coalesce("clique", "node")
    )
    tiles = _assign_tiles(distinct_df, part_size).groupBy(
        *_BUCKET_KEYS, "low_part", "high_part"
    )
    matches_df = materialize(
        tiles.applyInArrow(
            lambda tile: _verify_tile_pairs(tile, min_cosine),
            "node bigint, links bigint, lowest bigint",
        )
    )

    members_df = distinct_df.select("digest", "node", "clique", "copies")
    edges_df = matches_df.select("node", "lowest").union(cliques_df)
    nodes_df = (
        lookup_join(
            members_df,
            members_df.groupBy("clique").agg(F.sum("copies").alias("clique_size")),
            ["clique"],
        )
        .join(
            matches_df.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .join(connected_components(edges_df, "node", "lowest"), "node", "left")
    )
    component_id = F.coalesce("component", "node", "vec_id")
    return lookup_join(vectors_df.drop("vector"), nodes_df, ["digest"], "left").select(
        "vec_id",
        (F.zeroifnull("links") + F.zeroifnull(F.col("clique_size") - 1)).alias(
            "n_links"
        ),
        component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"),
    )


def choose_lsh_params(
    n_vectors: int, min_cosine: float, miss_probability: float
) -> tuple[int, int]:
    """Return the signature bits and table count that keep buckets small and recall constant as the data grows."""
    if not 0 < min_cosine < 1 or not 0 < miss_probability < 1:
        raise ValueError("the cosine and the miss probability must lie between 0 and 1")
    n_bits = max(_MIN_SIGNATURE_BITS, (n_vectors // _TARGET_BUCKET_SIZE).bit_length())
    collision_probability = (1 - math.acos(min_cosine) / math.pi) ** n_bits
    return n_bits, math.ceil(
        math.log(miss_probability) / math.log1p(-collision_probability)
    )


def _compute_signatures(
    vector: Column, n_bits: int, n_tables: int, seed: int
) -> Column:
    def hash_batches(batches: Iterator[pa.Array]) -> Iterator[dict]:
        for vectors in batches:
            lengths = vectors.value_lengths().to_numpy()
            signatures = np.zeros((len(vectors), n_tables), np.int64)
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                matrix = _to_scaled_matrix(vectors.take(rows))
                rng = np.random.default_rng(seed)
                for table_idx in range(n_tables):
                    signs = matrix @ rng.standard_normal((length, n_bits)) > 0
                    signatures[rows, table_idx] = signs @ (1 << np.arange(n_bits))
            yield {
                "signatures": to_list_array(
                    signatures.ravel(), np.arange(len(vectors) + 1) * n_tables
                )
            }

    return batch_udf(hash_batches, "signatures array<bigint>")(vector)["signatures"]


def _explode_signatures() -> Column:
    return F.posexplode("signatures").alias("table", "signature")


def _find_cliques(
    distinct_df: DataFrame, min_cosine: float, part_size: int
) -> DataFrame:
    """Return each `node` that is close to the pivot of its largest oversized bucket, with that pivot as `clique`."""
    entries_df = distinct_df.select("node", "dimensions", _explode_signatures())
    bucket_stats = F.struct(
        F.count("*").alias("size"), F.min_by("node", F.xxhash64("node")).alias("pivot")
    )
    oversized_df = (
        entries_df.groupBy(*_BUCKET_KEYS)
        .agg(bucket_stats.alias("crowd"))
        .filter(F.col("crowd.size") > part_size)
    )
    assignments_df = (
        lookup_join(entries_df, oversized_df, _BUCKET_KEYS)
        .groupBy("node")
        .agg(F.max("crowd")["pivot"].alias("clique"))
    )
    pivots_df = distinct_df.select(
        F.col("node").alias("clique"), F.col("vector").alias("pivot")
    )

    def dot(left_col: str, right_col: str) -> Column:
        products = F.zip_with(left_col, right_col, lambda x, y: x.cast("double") * y)
        return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)

    # The margin covers rounding error. Vectors with extreme norms fall back to pairwise comparison in the tiles.
    min_pivot_cosine = math.cos(math.acos(min_cosine) / 2) + 1e-9
    norms = F.sqrt(dot("vector", "vector")), F.sqrt(dot("pivot", "pivot"))
    is_near_pivot = dot("vector", "pivot") >= min_pivot_cosine * norms[0] * norms[1]
    candidates_df = lookup_join(
        distinct_df.join(assignments_df, "node"), pivots_df, ["clique"]
    )
    return candidates_df.filter(
        is_near_pivot & (F.least(*norms) > 1e-100) & (F.greatest(*norms) < 1e100)
    ).select("node", "clique")


def _assign_tiles(distinct_df: DataFrame, part_size: int) -> DataFrame:
    """Return one row per vector, hash table and tile. Bucket sizes are computed without shuffling the vectors.

    The largest clique of an oversized bucket is assigned to the last parts, which need not be compared with each other.
    """
    entries_df = distinct_df.select(
        "node", "clique", "dimensions", _explode_signatures()
    )
    bucket_size = F.sum("count")
    max_clique_size = F.max("count")
    n_non_clique_parts = F.ceil((bucket_size - max_clique_size) / part_size)
    split = F.struct(
        F.max(F.struct("count", "clique"))["clique"].alias("clique"),
        n_non_clique_parts.alias("loose_parts"),
        (n_non_clique_parts + F.ceil(max_clique_size / part_size)).alias("parts"),
    )
    buckets = entries_df.groupBy(*_BUCKET_KEYS, "clique").count().groupBy(*_BUCKET_KEYS)
    oversized_df = buckets.agg(split.alias("split"), bucket_size.alias("size")).filter(
        F.col("size") > part_size
    )
    splits_df = lookup_join(entries_df, oversized_df, _BUCKET_KEYS).groupBy("node")
    splits_df = splits_df.agg(
        F.map_from_entries(F.collect_list(F.struct("table", "split"))).alias("splits")
    )

    split, node_hash = F.try_element_at("splits", F.col("table")), F.xxhash64("node")
    n_non_clique_parts, n_parts = (
        F.coalesce(split[name], F.lit(1)) for name in ("loose_parts", "parts")
    )
    in_largest_clique = F.col("clique") == split["clique"]
    part = F.when(
        in_largest_clique,
        n_non_clique_parts + F.pmod(node_hash, n_parts - n_non_clique_parts),
    ).otherwise(F.pmod(node_hash, n_non_clique_parts))
    n_tiles = F.when(in_largest_clique, n_non_clique_parts).otherwise(n_parts)
    return (
        distinct_df.join(splits_df, "node", "left")
        .select("*", _explode_signatures())
        .withColumn("part", part)
        .withColumn(
            "partner", F.explode(F.when(n_tiles > 0, F.sequence(F.lit(0), n_tiles - 1)))
        )
        .withColumns(
            {
                "low_part": F.least("part", "partner"),
                "high_part": F.greatest("part", "partner"),
            }
        )
        .select(
            *_BUCKET_KEYS,
            "low_part",
            "high_part",
            "part",
            "node",
            "clique",
            "copies",
            "signatures",
            "vector",
        )
    )


def _verify_tile_pairs(tile: pa.Table, min_cosine: float) -> pa.Table:
    tile = tile.sort_by("node")
    table_idx, low_part, high_part = (
        tile[name][0].as_py() for name in ("table", "low_part", "high_part")
    )
    nodes, cliques, copy_counts, parts = (
        tile[name].to_numpy() for name in ("node", "clique", "copies", "part")
    )
    matrix = _to_scaled_matrix(tile["vector"].combine_chunks())
    norms = np.linalg.norm(matrix, axis=1)

    low_idx = np.flatnonzero(parts == low_part)
    high_idx = np.flatnonzero(parts == high_part)
    is_similar = (
        matrix[low_idx] @ matrix[high_idx].T / np.outer(norms[low_idx], norms[high_idx])
        >= min_cosine
    )
    rows, columns = np.nonzero(
        np.triu(is_similar, 1) if low_part == high_part else is_similar
    )
    left, right = low_idx[rows], high_idx[columns]
    signatures = flatten_list_array(tile["signatures"].combine_chunks())[0].reshape(
        len(nodes), -1
    )
    for group_ids in (cliques, *signatures.T[:table_idx]):
        is_new_pair = group_ids[left] != group_ids[right]
        left = left[is_new_pair]
        right = right[is_new_pair]

    link_counts = np.bincount(left, copy_counts[right], len(nodes)) + np.bincount(
        right, copy_counts[left], len(nodes)
    )
    root_nodes = nodes[find_component_roots(len(nodes), left, right)]
    return pa.table(
        {"node": nodes, "links": link_counts.astype(np.int64), "lowest": root_nodes}
    ).filter(link_counts > 0)


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as float64 rows, each scaled by a power of two so that squaring cannot overflow."""
    matrix = flatten_list_array(vectors)[0].astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
