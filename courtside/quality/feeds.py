"""Consistency checks across the raw feeds. `box_scores` is the output of `box_scores.union_layouts`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.arithmetic import count_or_zero, truncated, nan_to_null
from courtside.functions.logic import all_not_null
from courtside.ingest.box_scores import (
    ADVANCED,
    TRADITIONAL,
    get_corrected_lines,
    filter_to_preferred_layout,
    is_player_row,
)
from courtside.ingest.games import aggregate_game_sides
from courtside.operators.ranking import get_latest_records
from courtside.schema import COUNTING_STATS, METRICS


def compute_feed_coverage(game_log: DataFrame, box_scores: DataFrame) -> DataFrame:
    """For each game in any feed, report its game log pairing status and the box score layout an import would use."""
    log_coverage = aggregate_game_sides(game_log).select(
        "api_game_id", "log_rows", "paired"
    )

    def count_layout_rows(layout: str) -> Column:
        in_layout = F.col("layout") == layout
        return F.struct(
            F.lit(layout).alias("layout"),
            F.count_if(in_layout & (F.col("feed") == TRADITIONAL)).alias(
                "traditional_rows"
            ),
            F.count_if(in_layout & (F.col("feed") == ADVANCED)).alias("advanced_rows"),
        )

    v3 = count_layout_rows("v3")
    v2 = count_layout_rows("v2")
    v3_complete = (v3.traditional_rows > 0) & (v3.advanced_rows > 0)
    preferred_layout = F.when(v3_complete, v3).when(
        v2.traditional_rows + v2.advanced_rows > 0, v2
    )
    distinct_rows = box_scores.select(
        "api_game_id", "layout", "feed", "row_ordinal"
    ).distinct()
    box_coverage = distinct_rows.groupBy("api_game_id").agg(
        preferred_layout.alias("usable")
    )

    pairing_status = (
        F.when(F.isnull("log_rows"), "not_logged")
        .when(F.col("log_rows") == 1, "one_row")
        .when(F.col("log_rows") > 2, "too_many_rows")
        .when(F.col("paired"), "paired")
        .otherwise("bad_sides")
    )
    return log_coverage.join(box_coverage, "api_game_id", "full").select(
        "api_game_id",
        F.zeroifnull("log_rows").alias("log_rows"),
        pairing_status.alias("pairing"),
        F.coalesce("usable.layout", F.lit("none")).alias("layout"),
        F.zeroifnull("usable.traditional_rows").alias("traditional_rows"),
        F.zeroifnull("usable.advanced_rows").alias("advanced_rows"),
    )


def find_box_score_mismatches(box_scores: DataFrame) -> DataFrame:
    """Find stats that differ between the v2 and v3 layouts, comparing each player's last row per game and feed."""
    join_keys = ["api_game_id", "player_id"]

    def find_feed_mismatches(feed: str, stat_columns: dict[str, Column]) -> DataFrame:
        player_rows = box_scores.filter(is_player_row(feed)).withColumns(stat_columns)

        def get_latest_stats(layout: str) -> DataFrame:
            latest_df = get_latest_records(
                player_rows.filter(F.col("layout") == layout), join_keys, "row_ordinal"
            )
            return latest_df.select(
                *join_keys,
                F.array(*stat_columns).cast("array<double>").alias(f"{layout}_value"),
            )

        return (
            get_latest_stats("v3")
            .join(get_latest_stats("v2"), join_keys)
            .filter(F.col("v3_value") != F.col("v2_value"))
            .withColumn("measure", F.lit(list(stat_columns)))
            .select(
                *join_keys, F.inline(F.arrays_zip("measure", "v3_value", "v2_value"))
            )
            .filter(F.col("v3_value") != F.col("v2_value"))
        )

    traditional_df = find_feed_mismatches(
        TRADITIONAL, {stat: count_or_zero(F.col(stat)) for stat in COUNTING_STATS}
    )
    return traditional_df.unionByName(
        find_feed_mismatches(
            ADVANCED, {metric: F.zeroifnull(metric) for metric in METRICS}
        )
    )


def reconcile_scores(game_log: DataFrame, box_scores: DataFrame) -> DataFrame:
    """Reconcile the latest game log score for each game and team against the sum of its players' points."""
    keys = ["api_game_id", "team_id"]
    log_scores = game_log.filter(all_not_null(*keys)).select(
        *keys, "landed_at", nan_to_null(F.col("pts")).alias("pts")
    )
    latest_scores = get_latest_records(log_scores, keys, "landed_at", "pts").select(
        *keys, truncated(F.col("pts")).alias("log_points")
    )
    lines = get_corrected_lines(filter_to_preferred_layout(box_scores)).filter(
        F.isnotnull("team_id")
    )
    box_totals = lines.groupBy(*keys).agg(F.sum("points").alias("box_points"))
    scores_match = F.col("log_points") == F.col("box_points")
    match_status = (
        F.when(scores_match, "equal")
        .when(~scores_match, "different")
        .otherwise("incomplete")
    )
    return latest_scores.join(box_totals, keys, "full").withColumn(
        "verdict", match_status
    )
