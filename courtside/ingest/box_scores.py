"""Box score ingestion for two layouts (V3 and the older V2) and two feeds (traditional and advanced).

Redelivered rows are not deduplicated here. Callers deduplicate after selecting their columns, which reduces the
amount of data shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.arithmetic import count_or_zero, nan_to_null
from courtside.functions.parsing import has_playing_time, to_minutes
from courtside.functions.text import split_name
from courtside.operators.joins import lookup_join
from courtside.operators.ranking import get_latest_records
from courtside.schema import COUNTING_STATS, UNKNOWN, V2_COLUMN_NAMES, V3_COLUMN_NAMES
from courtside.sources.scratch import materialize

TRADITIONAL = "traditional"
ADVANCED = "advanced"


def normalize_v3(box_v3: DataFrame) -> DataFrame:
    """Map V3 rows to the league tables' column names and convert NaN to null."""
    return box_v3.select(
        "api_game_id",
        "feed",
        "row_ordinal",
        F.lit("v3").alias("layout"),
        F.col("person_id").alias("player_id"),
        "team_id",
        "first_name",
        F.col("family_name").alias("last_name"),
        "position",
        "minutes_text",
        *(
            nan_to_null(F.col(source)).alias(target)
            for target, source in V3_COLUMN_NAMES.items()
        ),
        "landed_at",
    )


def normalize_v2(box_v2: DataFrame) -> DataFrame:
    """Map V2 rows to the output schema of `normalize_v3`. V2 has a single name field and no position."""
    first_name, last_name = split_name(F.col("player_name"))
    return box_v2.select(
        "api_game_id",
        "feed",
        "row_ordinal",
        F.lit("v2").alias("layout"),
        "player_id",
        "team_id",
        first_name.alias("first_name"),
        last_name.alias("last_name"),
        F.lit(UNKNOWN).alias("position"),
        F.col("min_text").alias("minutes_text"),
        *(
            nan_to_null(F.col(source)).alias(target)
            for target, source in V2_COLUMN_NAMES.items()
        ),
        "landed_at",
    )


def union_layouts(box_v3: DataFrame, box_v2: DataFrame) -> DataFrame:
    """Union both layouts under a common schema. The result is the `box_scores` input of the other functions."""
    return normalize_v3(box_v3).unionByName(normalize_v2(box_v2)).drop("landed_at")


def filter_to_preferred_layout(box_scores: DataFrame) -> DataFrame:
    """Keep each game's traditional and advanced rows in one layout: V3 if it has both feeds, otherwise V2."""
    joined = lookup_join(
        box_scores.filter(F.col("feed").isin(TRADITIONAL, ADVANCED)),
        _compute_v3_completeness(box_scores),
        ["api_game_id"],
        "left",
    )
    return joined.filter(F.col("layout") == _preferred_layout()).drop("v3_complete")


def get_rows_for_games(box_scores: DataFrame, games: DataFrame) -> DataFrame:
    """Join `games` (one row per `api_game_id`) to their box score rows in the preferred layout.

    The layout is resolved per game and materialized first. The box scores then need only a single join, against a
    table whose size Spark knows, no matter how often the result is reused.
    """
    game_layouts = games.join(
        _compute_v3_completeness(box_scores), "api_game_id", "left"
    ).select(*games.columns, _preferred_layout())
    return lookup_join(box_scores, materialize(game_layouts), ["api_game_id", "layout"])


def _compute_v3_completeness(box_scores: DataFrame) -> DataFrame:
    has_both_feeds = F.bool_or(F.col("feed") == TRADITIONAL) & F.bool_or(
        F.col("feed") == ADVANCED
    )
    return (
        box_scores.filter(F.col("layout") == "v3")
        .groupBy("api_game_id")
        .agg(has_both_feeds.alias("v3_complete"))
    )


def _preferred_layout() -> Column:
    return F.when(F.col("v3_complete"), "v3").otherwise("v2").alias("layout")


def is_player_row(feed: str) -> Column:
    """Match the player rows of `feed`, excluding the team totals that responses also contain."""
    return (F.col("feed") == feed) & F.isnotnull("player_id")


def is_played_row() -> Column:
    return is_player_row(TRADITIONAL) & has_playing_time(F.col("minutes_text"))


def integer_count_columns() -> list[Column]:
    """Return the twelve counting stats as integer columns, with missing values set to 0."""
    return [count_or_zero(F.col(stat)).alias(stat) for stat in COUNTING_STATS]


def parse_playing_times(box_scores: DataFrame) -> DataFrame:
    """Parse each traditional row's playing time into minutes and flag whether the player played."""
    key_columns = ["layout", "api_game_id", "row_ordinal"]
    minutes_text = F.col("minutes_text")
    traditional_rows = (
        box_scores.filter(F.col("feed") == TRADITIONAL)
        .select(*key_columns, minutes_text)
        .distinct()
    )
    return traditional_rows.select(
        *key_columns,
        has_playing_time(minutes_text).alias("has_time"),
        to_minutes(minutes_text).alias("minutes_played"),
    )


def get_corrected_lines(box_scores: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the team and counting stats of the latest traditional row per game and player, if it has playing time.

    `box_scores` must contain only one layout per game. `extra_columns` are passed through to the output.
    """
    player_rows = box_scores.filter(is_player_row(TRADITIONAL)).select(
        "api_game_id",
        "player_id",
        "row_ordinal",
        "team_id",
        has_playing_time(F.col("minutes_text")).alias("played"),
        *integer_count_columns(),
        *extra_columns,
    )
    return (
        get_latest_records(player_rows, ["api_game_id", "player_id"], "row_ordinal")
        .filter("played")
        .drop("played", "row_ordinal")
    )
