"""Distributed solver for sparse linear systems with one unknown per DataFrame row.

MLlib's regressions keep the whole coefficient vector on the driver and broadcast it. Ratings have one unknown
per team or player, so here the vectors are DataFrames and only three sums per iteration reach the driver.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from courtside.operators.joins import lookup_join
from courtside.session import get_shuffle_partitions
from courtside.sources.scratch import IterationCheckpointer, materialize

_MAX_STEPS = 1000
_ENTRIES_PER_PARTITION = 50_000
_ENTRIES_PER_BLOCK = 50_000


@contextmanager
def resident_matrix(
    entries: DataFrame, key: Sequence[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Cache matrix entries partitioned and sorted by `key` within the context, so products shuffle only the vector.

    Yields a function that joins a vector, given as rows of key and `value`, to the entries. Keys with more than half
    a partition's worth of entries are salted, and their value is replicated for each salt.
    `entries` should be materialized, because partitions are recomputed from it if an executor is lost.
    """
    num_entries = entries.count()
    num_partitions = _get_num_partitions(entries, num_entries)
    limit = num_entries / (2 * num_partitions)
    key_hash = F.xxhash64(*key)
    # Safe to collect: fewer than 2 * num_partitions keys can exceed the limit.
    skewed = dict(
        entries.groupBy(key_hash).count().filter(F.col("count") > limit).collect()
    )
    salt_counts = F.map_from_arrays(
        F.lit(list(skewed)).cast("array<bigint>"),
        F.lit([math.ceil(n / limit) for n in skewed.values()]).cast("array<int>"),
    )
    num_salts = F.coalesce(F.try_element_at(salt_counts, key_hash), F.lit(1))

    def salted_key(salt: Column) -> Column:
        return F.struct(*key, salt.alias("salt")).alias("_slot")

    salted = entries.select(
        "*", salted_key(F.pmod(F.hash(*entries.columns), num_salts))
    )
    cached = (
        salted.repartition(num_partitions, "_slot")
        .sortWithinPartitions("_slot")
        .persist()
    )

    def join_vector(vector: DataFrame) -> DataFrame:
        replicated = vector.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        partitioned = replicated.select(
            salted_key(F.col("_salt")), "value"
        ).repartition(num_partitions, "_slot")
        return cached.join(partitioned.hint("merge"), "_slot").drop("_slot")

    try:
        # Populate the cache: Spark only uses a cached table's partitioning once it has been computed.
        cached.count()
        yield join_vector
    finally:
        cached.unpersist()


@contextmanager
def resident_gram_matrix(
    entries: DataFrame, *, row: str, column: str, weight: str, group: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Cache a matrix X and yield a function that multiplies a vector by X and then by X's transpose.

    Vectors are rows of `column` and `value`. The input must contain every column of X exactly once; the output holds
    partial sums that still need aggregating. Each `group` forms a block that is pre-aggregated locally, so a product
    shuffles one value per row and column of each block rather than one per entry. Any grouping gives the same product,
    but it is most efficient when each row and column appears in few groups. Large groups are split into a grid of
    blocks. `entries` should be materialized.
    """
    num_partitions = _get_num_partitions(entries, entries.count())
    grid_sizes = entries.groupBy(group).agg(
        F.ceil(F.sqrt(F.count("*") / _ENTRIES_PER_BLOCK)).alias("_grid")
    )
    with_grid = lookup_join(
        entries,
        materialize(grid_sizes.filter("_grid > 1")),
        [group],
        "left",
        match_nulls=True,
    )
    cell = (
        F.pmod(F.hash(axis), F.coalesce("_grid", F.lit(1))) for axis in (row, column)
    )
    blocks = with_grid.select(
        F.hash(group, *cell).alias("block"), row, column, F.col(weight).alias("weight")
    )

    def pack_blocks(target: str, source: str) -> DataFrame:
        """Collect each target's terms per block. Targets and sources are indexed by their 1-based `place` in it."""
        target_idx, source_idx = (
            F.dense_rank().over(Window.partitionBy("block").orderBy(c))
            for c in (target, source)
        )
        return (
            blocks.repartition(num_partitions, "block")
            .withColumns({"source_place": source_idx, "place": target_idx})
            .groupBy("block", F.col(target).alias("id"), "place")
            .agg(F.collect_list(F.struct("source_place", "weight")).alias("terms"))
            .groupBy("block")
            .agg(F.collect_list(F.struct("id", "place", "terms")).alias("targets"))
            .sortWithinPartitions("block")
            .persist()
        )

    def dot_product(target: Column) -> Column:
        total = F.aggregate(
            target.terms,
            F.lit(0.0),
            lambda acc, term: acc
            + term.weight * F.get("values", term.source_place - 1),
        )
        return F.struct(
            target.id.alias("id"), target.place.alias("place"), total.alias("value")
        )

    def multiply_blocks(matrix: DataFrame, vector: DataFrame) -> DataFrame:
        ordered_values = F.sort_array(
            F.collect_list(F.struct("place", "value"))
        ).value.alias("values")
        packed = (
            vector.repartition(num_partitions, "block")
            .groupBy("block")
            .agg(ordered_values)
        )
        return matrix.join(packed.hint("merge"), "block").select(
            "block", F.inline(F.transform("targets", dot_product))
        )

    def matvec(vector: DataFrame) -> DataFrame:
        partial_sums = multiply_blocks(by_row, join_vector(vector))
        row_sums = partial_sums.withColumn(
            "value", F.sum("value").over(Window.partitionBy("id"))
        )
        return multiply_blocks(by_column, row_sums).select(
            F.col("id").alias(column), "value"
        )

    by_row = pack_blocks(row, column)
    by_column = pack_blocks(column, row)
    try:
        # Populate the caches: Spark only uses a cached table's partitioning once it has been computed.
        by_row.count()
        by_column.count()
        indices = by_column.select("block", F.inline("targets")).select(
            "block", "place", F.col("id").alias(column)
        )
        with resident_matrix(materialize(indices), [column]) as join_vector:
            yield matvec
    finally:
        by_row.unpersist()
        by_column.unpersist()


def solve(
    equations: DataFrame,
    key: Sequence[str],
    matvec: Callable[[DataFrame], DataFrame],
    max_residual: float,
    ridge: float = 0.0,
) -> DataFrame:
    """Solve A x = b for a symmetric positive definite A by preconditioned conjugate gradients.

    `equations` has one row per unknown: its `key`, A's `diagonal` entry and b's `target`. It is returned with a
    `solution` column added. `matvec` takes a vector as rows of key and `value` and returns its product with A in
    the same form, as partial sums to be aggregated by key. Iteration stops once the Euclidean norm of b - A x is
    at most `max_residual`. `ridge` is a term included in every diagonal entry but omitted by `matvec`.

    Uses the Chronopoulos and Gear (1989) variant, which needs one pass over A and one reduction
    per iteration.
    """
    zero = F.lit(0.0)
    state = equations.withColumns(
        {"solution": zero, "residual": F.col("target").cast("double")}
    )
    checkpointer = IterationCheckpointer()
    state = checkpointer.store(
        state.withColumns({"direction": zero, "direction_image": zero})
    )
    residual = F.col("residual")
    preconditioned_residual = residual / F.col("diagonal")
    prev_gamma = alpha = None

    for _ in range(_MAX_STEPS):
        # A single aggregation both sums the product and merges it into the state, so it needs only one shuffle.
        terms = matvec(state.select(*key, preconditioned_residual.alias("value")))
        state_aggs = (
            F.max(column).alias(column) for column in state.columns if column not in key
        )
        grouped = state.unionByName(terms, allowMissingColumns=True).groupBy(*key)
        product = F.sum("value") + ridge * (F.max("residual") / F.max("diagonal"))
        observation = Observation()
        state = checkpointer.store(
            grouped.agg(*state_aggs, product.alias("image")).observe(
                observation,
                F.sum(residual * residual).alias("squared_residual"),
                F.sum(residual * preconditioned_residual).alias("energy"),
                F.sum(F.col("image") * preconditioned_residual).alias("curvature"),
            )
        )
        squared_residual, gamma, delta = map(
            observation.get.get, ("squared_residual", "energy", "curvature")
        )
        if (squared_residual or 0.0) <= max_residual**2:
            return state.select(*equations.columns, "solution")

        beta = gamma / prev_gamma if prev_gamma else 0.0
        alpha = gamma / (delta - (beta * gamma / alpha if alpha else 0.0))
        prev_gamma = gamma
        direction = preconditioned_residual + beta * F.col("direction")
        direction_product = F.col("image") + beta * F.col("direction_image")
        state = state.withColumns(
            {
                "solution": F.col("solution") + alpha * direction,
                "residual": residual - alpha * direction_product,
                "direction": direction,
                "direction_image": direction_product,
            }
        ).drop("image")

    raise ArithmeticError(
        f"the residual is still above {max_residual} after {_MAX_STEPS} steps"
    )


def _get_num_partitions(entries: DataFrame, num_entries: int) -> int:
    return min(
        get_shuffle_partitions(entries.sparkSession),
        1 + num_entries // _ENTRIES_PER_PARTITION,
    )
