"""Exact k-nearest-neighbour search within groups, without comparing all pairs.

Each group starts as a single cell. Oversized cells are split by k-d trees built from samples of their points, level by
level and entirely on the executors, until every cell is small enough. The first pass computes each point's search
radius from the neighbours in its own cell. This is an upper bound on the distance to its true neighbours, so the second
pass routes the point through the same trees to only the cells that intersect that radius.
"""

from functools import reduce

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from courtside.operators import kd_tree
from courtside.operators.joins import lookup_join
from courtside.operators.kd_tree import KdTree, nearest, compute_search_radii
from courtside.operators.ranking import get_top_n
from courtside.session import get_shuffle_partitions
from courtside.sources.scratch import IterationCheckpointer, materialize

# Serialize the k-d tree module with the tasks so executors do not need this package installed.
cloudpickle.register_pickle_by_value(kd_tree)

_CELL_KEY = ["group", "cell"]
# `cell` is a path of leaf ids, one per split. A negative `radius` restricts a site to its own cell.
_SITE_SCHEMA = "group string, cell string, position array<double>, id bigint, place bigint, radius double"
_SAMPLES_PER_LEAF = 16
_SAMPLES_PER_TREE = 4096
_POINTS_PER_CHUNK = 50_000


def find_nearest_neighbours(
    points: DataFrame, k: int, points_per_cell: int = 8000
) -> DataFrame:
    """Return each point's `k` nearest neighbours in its group, ranked by Euclidean distance and then by id.

    `points` must have a string `group`, a bigint `id` that is unique within the group and a `position` array, all
    non-null. The result has the columns `group`, `id`, `place`, `other_id` and `distance`.
    """
    points = materialize(points.select("group", "id", "position"))
    # Points at the same position share their neighbours, so query once per position. Fetch one extra candidate
    # because each point later excludes itself. Only the lowest ids at a position can be selected as neighbours.
    num_candidates = k + 1
    sites = get_top_n(points, ["id"], num_candidates, per=["group", "position"])
    checkpointer = IterationCheckpointer()
    samples_by_level = []
    sites = checkpointer.store(
        sites.withColumns({"cell": F.lit(""), "radius": F.lit(-1.0)})
    )
    while not (
        samples := materialize(
            _sample_large_cells(sites, points_per_cell, len(samples_by_level))
        )
    ).isEmpty():
        samples_by_level.append(samples)
        sites = checkpointer.store(_assign_to_child_cells(sites, samples))

    def with_search_radii(cell_pdf: pd.DataFrame) -> pd.DataFrame:
        query_pdf = cell_pdf[cell_pdf.place == 1]
        return query_pdf.assign(
            radius=compute_search_radii(
                np.stack(cell_pdf.position),
                np.stack(query_pdf.position),
                num_candidates,
            )
        )

    def search_cell(query_pdf: pd.DataFrame, cell_pdf: pd.DataFrame) -> pd.DataFrame:
        if query_pdf.empty or cell_pdf.empty:
            return pd.DataFrame()
        cell_pdf = cell_pdf.sort_values("id")
        radii = query_pdf.radius.to_numpy()
        query_idx, neighbour_idx, distances, _ = nearest(
            np.stack(cell_pdf.position),
            np.stack(query_pdf.position),
            radii,
            num_candidates,
        )
        in_radius = distances <= radii[query_idx]
        matches = query_pdf[["group", "position"]].iloc[query_idx[in_radius]]
        return matches.assign(
            other_id=cell_pdf.id.to_numpy()[neighbour_idx[in_radius]],
            distance=distances[in_radius],
        )

    def group_by_cell(df: DataFrame) -> GroupedData:
        # The search is expensive for its data size, so fix the partition count to prevent AQE from coalescing.
        return df.repartition(
            get_shuffle_partitions(df.sparkSession), *_CELL_KEY
        ).groupBy(*_CELL_KEY)

    queries = materialize(
        group_by_cell(sites)
        .applyInPandas(with_search_radii, _SITE_SCHEMA)
        .withColumn("cell", F.lit(""))
    )
    routed_queries = reduce(
        lambda df, samples: materialize(_assign_to_child_cells(df, samples)),
        samples_by_level,
        queries,
    )
    candidates = group_by_cell(routed_queries).cogroup(group_by_cell(sites))
    candidates = candidates.applyInPandas(
        search_cell,
        "group string, position array<double>, other_id bigint, distance double",
    )

    # The collected lists are bounded: `get_top_n` returns at most `num_candidates` rows per position.
    top_candidates = get_top_n(
        candidates, ["distance", "other_id"], num_candidates, per=["group", "position"]
    )
    candidate_lists = top_candidates.groupBy("group", "position").agg(
        F.sort_array(F.collect_list(F.struct("distance", "other_id"))).alias("nearest")
    )
    neighbours = F.slice(
        F.filter("nearest", lambda candidate: candidate.other_id != F.col("id")), 1, k
    )
    exploded = lookup_join(points, candidate_lists, ["group", "position"]).select(
        "group", "id", F.posexplode(neighbours)
    )
    return exploded.select(
        "group",
        "id",
        (exploded.pos + 1).cast("bigint").alias("place"),
        "col.other_id",
        "col.distance",
    )


def _sample_large_cells(sites: DataFrame, points_per_cell: int, seed: int) -> DataFrame:
    """Return a bounded `sample` of positions for each oversized cell and the number of `chunks` to process it in.

    The sample only affects how balanced the child cells are, not which neighbours are found.
    """
    positions = sites.where("place = 1")
    large_cells = (
        positions.groupBy(*_CELL_KEY).count().where(F.col("count") > points_per_cell)
    )
    fraction = F.least(
        F.lit(2 * _SAMPLES_PER_LEAF / points_per_cell),
        _SAMPLES_PER_TREE / F.col("count"),
    )
    sampled = lookup_join(positions, large_cells, _CELL_KEY).where(
        F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(2**48)) < fraction * 2**48
    )
    return sampled.groupBy(*_CELL_KEY).agg(
        F.sort_array(F.collect_list("position")).alias("sample"),
        F.ceil(F.max("count") / _POINTS_PER_CHUNK).alias("chunks"),
    )


def _assign_to_child_cells(sites: DataFrame, samples: DataFrame) -> DataFrame:
    """Assign each site in a sampled cell to every child cell that intersects its search radius."""

    def route_chunk(chunk_pdf: pd.DataFrame, sample_pdf: pd.DataFrame) -> pd.DataFrame:
        if chunk_pdf.empty:
            return pd.DataFrame()
        sample = np.stack(sample_pdf["sample"].iloc[0])
        tree = KdTree(sample, min(_SAMPLES_PER_LEAF, len(sample) // 2))
        site_idx, leaf_ids = tree.leaves_within(
            np.stack(chunk_pdf.position), chunk_pdf.radius.to_numpy()
        )
        return (
            chunk_pdf.iloc[site_idx]
            .drop(columns="chunk")
            .assign(cell=f"{chunk_pdf.cell.iloc[0]}/" + leaf_ids.astype(str))
        )

    chunked = lookup_join(sites, samples.drop("sample"), _CELL_KEY)
    chunked = chunked.withColumn("chunk", F.pmod(F.xxhash64("id"), "chunks")).drop(
        "chunks"
    )
    replicated_samples = samples.select(
        *(samples[name].alias(name) for name in _CELL_KEY),
        "sample",
        F.explode(F.sequence(F.lit(0), samples.chunks - 1)).alias("chunk"),
    )
    reassigned = (
        chunked.groupBy(*_CELL_KEY, "chunk")
        .cogroup(replicated_samples.groupBy(*_CELL_KEY, "chunk"))
        .applyInPandas(route_chunk, _SITE_SCHEMA)
    )
    return reassigned.unionByName(
        lookup_join(sites, samples.select(*_CELL_KEY), _CELL_KEY, "left_anti")
    )
