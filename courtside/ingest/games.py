"""Build games from the game log, which has one row per team per game."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.arithmetic import truncated, nan_to_null
from courtside.functions.parsing import to_date, to_game_id
from courtside.operators.ranking import get_top_n

MAIN_LEAGUE = "00"
REGULAR_SEASON = "Regular Season"
DEFAULT_SEASON = "2023-24"
DEFAULT_GAME_LIMIT = 5


def filter_regular_season(game_log: DataFrame) -> DataFrame:
    """Filter the game log to the rows that imports use: the main league's regular-season games."""
    return game_log.filter(
        (F.col("league_id") == MAIN_LEAGUE) & (F.col("season_type") == REGULAR_SEASON)
    )


def aggregate_game_sides(game_log: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Aggregate home and away rows into one row per game id. Supports both batch and streaming input.

    A game is `paired` if it has exactly two log rows, one home and one away. The values of unpaired games are not
    meaningful. The game date comes from the home row.
    """
    is_home = F.col("matchup").contains(" vs. ")
    is_away = ~is_home & F.col("matchup").contains(" @ ")
    return (
        game_log.filter(F.isnotnull("api_game_id"))
        .groupBy(*within, "api_game_id")
        .agg(
            F.count("*").alias("log_rows"),
            (
                (F.count("*") == 2)
                & (F.count_if(is_home) == 1)
                & (F.count_if(is_away) == 1)
            ).alias("paired"),
            F.max(F.when(is_home, to_date(F.col("game_date")))).alias("game_date"),
            F.max(F.when(is_home, F.col("team_id"))).alias("home_team_id"),
            F.max(F.when(is_away, F.col("team_id"))).alias("away_team_id"),
            F.max(F.when(is_home, nan_to_null(F.col("pts")))).alias("home_pts"),
            F.max(F.when(is_away, nan_to_null(F.col("pts")))).alias("away_pts"),
            F.max("landed_at").alias("completed_at"),
        )
        .withColumns(
            {
                "home_score": truncated(F.col("home_pts")),
                "away_score": truncated(F.col("away_pts")),
            }
        )
    )


def build_games(game_log: DataFrame, season: str) -> DataFrame:
    """Build a season's paired regular-season games, with the games table's columns plus the feed's `api_game_id`.

    Unparseable ids, dates and scores become null. These games are retained so that validation can reject them.
    """
    game_sides = aggregate_game_sides(
        filter_regular_season(game_log).filter(F.col("season") == season), ["season"]
    )
    return game_sides.filter("paired").select(
        "api_game_id",
        to_game_id(F.col("api_game_id")).alias("game_id"),
        "game_date",
        "season",
        "home_team_id",
        "away_team_id",
        "home_score",
        "away_score",
    )


def get_latest_games(games: DataFrame, limit: int) -> DataFrame:
    """Return the latest `limit` games from `build_games`, with their rank in `place`. Null dates sort last."""
    return get_top_n(games, [F.desc("game_date"), "api_game_id"], limit).select(
        "place", *games.columns
    )
