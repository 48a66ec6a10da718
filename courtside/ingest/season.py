"""Build a season's stat lines, players, metrics and injuries from its box scores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.arithmetic import exact_mean
from courtside.functions.logic import all_not_null
from courtside.functions.parsing import to_inches, to_minutes, to_pounds
from courtside.ingest.box_scores import (
    ADVANCED,
    is_played_row,
    is_player_row,
    get_rows_for_games,
    integer_count_columns,
)
from courtside.operators.joins import lookup_join
from courtside.operators.ranking import get_earliest_records
from courtside.operators.sequences import number_rows
from courtside.schema import LINES, METRICS, PLAYERS, SEASON_METRICS, UNKNOWN

# Sort order for assigning ids and resolving a player's team: latest game first, then feed order.
_LINE_ORDER = ("age", "api_game_id", "row_ordinal")
_UNDATED_AGE_SENTINEL = 2**31 - 1

# Decimal places of the season means.
_METRIC_DECIMAL_PLACES = {
    "usage_rate": 3,
    "true_shooting_pct": 3,
    "player_efficiency_rating": 3,
    "offensive_rating": 1,
    "defensive_rating": 1,
}


def get_season_rows(games: DataFrame, box_scores: DataFrame) -> DataFrame:
    """Return the box score rows for `games` in each game's preferred layout, as input for the builders below."""
    age = F.coalesce(-F.unix_date("game_date"), F.lit(_UNDATED_AGE_SENTINEL))
    return get_rows_for_games(
        box_scores, games.select("api_game_id", "game_id", age.alias("age"))
    )


def build_unnumbered_lines(season_rows: DataFrame) -> DataFrame:
    """Build one stat line per deduplicated row with playing time. A player listed twice still gets two lines."""
    played_rows = season_rows.filter(is_played_row()).select(
        *_LINE_ORDER, "game_id", "player_id", "minutes_text", *integer_count_columns()
    )
    return (
        played_rows.distinct()
        .withColumn("minutes_played", to_minutes(F.col("minutes_text")))
        .drop("minutes_text")
    )


def build_lines(season_rows: DataFrame) -> DataFrame:
    """Build the stat lines table, with a sequential `stat_id` starting at 1, latest game first."""
    return number_rows(
        build_unnumbered_lines(season_rows), _LINE_ORDER, "stat_id"
    ).select(*LINES.columns)


def build_players(
    season_rows: DataFrame, profiles: DataFrame | None = None
) -> DataFrame:
    """Build the players table from each player's latest stat line, so traded players get their latest team.

    If `profiles` is given, position, height and weight come only from the player's first profile row.
    """
    played_rows = season_rows.filter(is_played_row()).select(
        "player_id", "team_id", "first_name", "last_name", "position", *_LINE_ORDER
    )
    players = get_earliest_records(played_rows, ["player_id"], *_LINE_ORDER).drop(
        *_LINE_ORDER
    )
    if profiles is None:
        profile_columns = dict.fromkeys(
            ["height_inches", "weight_lbs"], F.lit(None).cast("bigint")
        )
    else:
        players = players.drop("position").join(
            get_earliest_records(profiles, ["player_id"], "row_ordinal"),
            "player_id",
            "left",
        )
        profile_columns = {
            "position": F.coalesce(F.nullif("position", F.lit("")), F.lit(UNKNOWN)),
            "height_inches": to_inches(F.col("height")),
            "weight_lbs": to_pounds(F.col("weight")),
        }
    return players.withColumns(profile_columns).select(*PLAYERS.columns)


def build_metrics(season_rows: DataFrame, season: str) -> DataFrame:
    """Average each player's advanced metrics over the stat lines that have a matching advanced row.

    Uses the player's last advanced row per game and treats missing values as 0. Sums are exact, so the rounded
    means do not depend on the order in which partitions are merged.
    """
    played_ordinal, advanced_ordinal = (
        F.when(condition, F.col("row_ordinal"))
        for condition in (is_played_row(), is_player_row(ADVANCED))
    )
    appearances = (
        season_rows.filter(F.isnotnull("player_id"))
        .withColumns({"played": played_ordinal, "advanced": advanced_ordinal})
        .groupBy("api_game_id", "age", "player_id")
        .agg(
            F.count_distinct("played").alias("lines"),
            F.min("played").alias("row_ordinal"),
            *(
                F.max_by(F.zeroifnull(metric), "advanced").alias(metric)
                for metric in METRICS
            ),
        )
    )

    def weighted_mean(metric: str) -> Column:
        return exact_mean(
            F.col(metric), F.col("lines"), _METRIC_DECIMAL_PLACES[metric]
        ).alias(metric)

    season_means = (
        appearances.filter(all_not_null("row_ordinal", *METRICS))
        .groupBy("player_id")
        .agg(
            F.min(F.struct(*_LINE_ORDER)).alias("first_line"),
            *map(weighted_mean, METRICS),
        )
        .select("player_id", F.lit(season).alias("season"), *METRICS, "first_line.*")
    )
    return number_rows(season_means, _LINE_ORDER, "metric_id").select(
        *SEASON_METRICS.columns
    )


def filter_injuries_by_players(players: DataFrame, injuries: DataFrame) -> DataFrame:
    """Filter the manually maintained injury reports to the given players."""
    return lookup_join(
        injuries, players.select("player_id"), ["player_id"], "left_semi"
    )
