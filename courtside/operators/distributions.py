"""Exact quantiles, ranks and z-scores for groups of any size.

Spark's `percentile` collects a group's distinct values in one task, and `summary` does not interpolate. This
module counts each value first, then computes cumulative counts over ordered slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.operators.joins import lookup_join
from courtside.operators.sequences import running, total


def compute_distribution(
    df: DataFrame, keys: Sequence[str], column: str, *extra_aggs: Column
) -> DataFrame:
    """Return a frequency distribution with one row per group and distinct non-null value.

    Each row has the value's `occurrences`, any `extra_aggs` over those occurrences, the number of the group's
    values `below` it, and the group's `size` and `mean`.
    """
    counts = (
        df.filter(F.isnotnull(column))
        .groupBy(*keys, column)
        .agg(F.count("*").alias("occurrences"), *extra_aggs)
    )
    return compute_distribution_from_counts(counts, keys, column)


def compute_distribution_from_counts(
    counts: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Return the same result as `compute_distribution` from pre-aggregated `occurrences`."""
    cumulative = running(counts, keys, [column], up_to=total("occurrences"))
    group_stats = cumulative.groupBy(*keys).agg(
        F.sum("occurrences").alias("size"),
        (
            F.sum(F.col(column).cast("double") * F.col("occurrences"))
            / F.sum("occurrences")
        ).alias("mean"),
    )
    joined = lookup_join(cumulative, group_stats, keys, match_nulls=True)
    return joined.withColumn("below", F.col("up_to") - F.col("occurrences")).drop(
        "up_to"
    )


def quantile(column: str, probability: float) -> Column:
    """Aggregate a group's distribution to the linearly interpolated value at position p(n - 1)."""
    position = probability * (F.col("size") - 1)
    lower = F.max(F.when(F.col("below") <= F.floor(position), F.col(column)))
    upper = F.max(F.when(F.col("below") <= F.ceil(position), F.col(column)))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def standard_deviation(column: str) -> Column:
    """Aggregate a group's distribution to its sample standard deviation, or null for a single observation."""
    sum_sq = F.sum(F.col("occurrences") * (F.col(column) - F.col("mean")) ** 2)
    return F.sqrt(F.try_divide(sum_sq, F.sum("occurrences") - 1))


def with_z_scores(
    df: DataFrame, columns: Sequence[str], output_col: str, per: Sequence[str] = ()
) -> DataFrame:
    """Add an array of the columns' z-scores, using the population standard deviation. Constant columns score 0."""
    stddevs = (
        F.when(F.min(column) < F.max(column), F.stddev_pop(column))
        for column in columns
    )
    moments = F.struct(
        F.array(*map(F.avg, columns)).alias("means"), F.array(*stddevs).alias("spreads")
    )
    stats = df.groupBy(*per).agg(moments.alias("_scale"))
    with_stats = (
        lookup_join(df, stats, per, match_nulls=True)
        if per
        else df.withColumn("_scale", stats.scalar())
    )
    z_scores = (
        F.zeroifnull(
            F.try_divide(
                F.col(column) - F.get("_scale.means", index),
                F.get("_scale.spreads", index),
            )
        )
        for index, column in enumerate(columns)
    )
    return with_stats.withColumn(output_col, F.array(*z_scores)).drop("_scale")
