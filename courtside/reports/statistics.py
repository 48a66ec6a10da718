"""Descriptive statistics that follow pandas definitions and rounding."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.arithmetic import round_half_even
from courtside.operators.correlations import compute_pairwise_correlations
from courtside.operators.distributions import (
    compute_distribution,
    quantile,
    standard_deviation,
)
from courtside.reports.league import join_players_to_teams
from courtside.reports.totals import (
    build_rollup_aggregates,
    build_consistency_metrics,
    aggregate_line_totals,
)


def describe(
    rows: DataFrame, measures: Sequence[str], places: int | None = 2
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles as rows, one column per measure."""
    values = F.array(*(F.col(measure).cast("double") for measure in measures))
    distribution = compute_distribution(
        rows.select(F.posexplode(values).alias("measure", "value")),
        ["measure"],
        "value",
    )
    summary_aggs = {
        "count": F.max("size").cast("double"),
        "mean": F.max("mean"),
        "std": standard_deviation("value"),
        "min": F.min("value"),
        "25%": quantile("value", 0.25),
        "50%": quantile("value", 0.5),
        "75%": quantile("value", 0.75),
        "max": F.max("value"),
    }
    stats_by_measure = distribution.groupBy("measure").agg(
        F.array(*summary_aggs.values()).alias("figures")
    )

    # A measure with no values has no distribution, but still gets a column with a count of 0 and nulls elsewhere.
    def build_measure_column(measure: str) -> Column:
        matching_stats = F.when(
            F.col("measure") == measures.index(measure), F.col("figures")
        )
        stats = F.coalesce(F.max(matching_stats), F.lit([0.0]))
        return F.transform(stats, lambda value: _maybe_round(value, places)).alias(
            measure
        )

    summary_df = stats_by_measure.agg(
        F.lit(list(summary_aggs)).alias("statistic"),
        *map(build_measure_column, measures),
    )
    return summary_df.select(F.inline(F.arrays_zip(*summary_df.columns)))


def correlation_matrix(
    rows: DataFrame, measures: Sequence[str], places: int | None = 3
) -> DataFrame:
    """Compute the Pearson correlation matrix in a single pass, using pairwise complete observations."""
    pairs = list(combinations_with_replacement(measures, 2))
    correlations = compute_pairwise_correlations(rows, pairs).withColumn(
        "correlation", _maybe_round(F.col("correlation"), places)
    )
    pair_map_df = correlations.agg(
        F.map_from_entries(F.collect_list(F.struct("pair", "correlation"))).alias(
            "by_pair"
        )
    )

    def build_matrix_row(measure: str) -> Column:
        pair_indices = (
            pairs.index(
                (measure, other) if (measure, other) in pairs else (other, measure)
            )
            for other in measures
        )
        return F.struct(
            F.lit(measure), *(pair_map_df.by_pair[index] for index in pair_indices)
        )

    return pair_map_df.select(F.inline(F.array(*map(build_matrix_row, measures)))).toDF(
        "measure", *measures
    )


def player_consistency(
    lines: DataFrame, players: DataFrame, teams: DataFrame
) -> DataFrame:
    """Compute the game count, averages and standard deviation of points per display name.

    Players with the same name are aggregated together. Results are ordered by average points, descending.
    """
    player_lookup = (
        join_players_to_teams(players, teams)
        .where(F.isnotnull("player"))
        .select("player_id", "player")
    )
    totals_by_name = (
        aggregate_line_totals(lines, ["player_id"])
        .join(player_lookup, "player_id")
        .groupBy("player")
        .agg(*build_rollup_aggregates())
    )
    return totals_by_name.select(
        "player",
        F.col("lines_with_points").alias("games"),
        *(
            round_half_even(metric, 2).alias(name)
            for name, metric in build_consistency_metrics().items()
        ),
    ).orderBy(F.desc("average_points"), "player")


def _maybe_round(value: Column, places: int | None) -> Column:
    return value if places is None else round_half_even(value, places)
