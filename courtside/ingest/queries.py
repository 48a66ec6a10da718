"""Standalone queries for each step of a season import, reading from a folder of raw feeds."""

from pyspark.sql import DataFrame, SparkSession

from courtside.ingest.box_scores import (
    union_layouts,
    filter_to_preferred_layout,
    parse_playing_times,
)
from courtside.ingest.games import (
    DEFAULT_GAME_LIMIT,
    DEFAULT_SEASON,
    build_games,
    get_latest_games,
)
from courtside.ingest.season import (
    build_lines,
    build_metrics,
    build_players,
    filter_injuries_by_players,
    get_season_rows,
)
from courtside.ingest.teams import build_teams
from courtside.schema import (
    BOX_V2,
    BOX_V3,
    GAME_LOG,
    INJURIES,
    PLAYER_PROFILES,
    TEAM_DIRECTORY,
    TEAMS,
)
from courtside.sources.tables import read_table, read_tables


def ingest_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Build teams from the team directory, looking up conference and division in the existing teams table."""
    return build_teams(*read_tables(spark, folder, TEAM_DIRECTORY, TEAMS))


def ingest_games(
    spark: SparkSession, folder: str, season: str = DEFAULT_SEASON
) -> DataFrame:
    """Build a season's games by pairing the home and away rows of the game log."""
    return build_games(read_table(spark, folder, GAME_LOG), season)


def newest_valid_games(
    spark: SparkSession,
    folder: str,
    season: str = DEFAULT_SEASON,
    limit: int = DEFAULT_GAME_LIMIT,
) -> DataFrame:
    """Return a season's latest `limit` games, as selected by an import with a game limit."""
    return get_latest_games(ingest_games(spark, folder, season), limit)


def ingest_box_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return normalized, deduplicated box score rows in each game's preferred layout."""
    return filter_to_preferred_layout(_read_box_scores(spark, folder)).distinct()


def box_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the playing time in minutes for each traditional box score row."""
    return parse_playing_times(_read_box_scores(spark, folder))


def ingest_player_game_stats(
    spark: SparkSession, folder: str, season: str = DEFAULT_SEASON
) -> DataFrame:
    """Build a season's player stat lines with sequential ids."""
    return build_lines(_read_season_rows(spark, folder, season))


def ingest_players(
    spark: SparkSession, folder: str, season: str = DEFAULT_SEASON
) -> DataFrame:
    """Build a season's players from box scores only."""
    return build_players(_read_season_rows(spark, folder, season))


def ingest_player_profiles(
    spark: SparkSession, folder: str, season: str = DEFAULT_SEASON
) -> DataFrame:
    """Build a season's players, enriched with position, height and weight from their profiles."""
    return build_players(
        _read_season_rows(spark, folder, season),
        read_table(spark, folder, PLAYER_PROFILES),
    )


def ingest_advanced_metrics(
    spark: SparkSession, folder: str, season: str = DEFAULT_SEASON
) -> DataFrame:
    """Average each player's advanced metrics over a season."""
    return build_metrics(_read_season_rows(spark, folder, season), season)


def ingest_injuries(
    spark: SparkSession, folder: str, season: str = DEFAULT_SEASON
) -> DataFrame:
    """Return the injury reports for players who played in a season."""
    return filter_injuries_by_players(
        ingest_players(spark, folder, season), read_table(spark, folder, INJURIES)
    )


def _read_box_scores(spark: SparkSession, folder: str) -> DataFrame:
    return union_layouts(*read_tables(spark, folder, BOX_V3, BOX_V2))


def _read_season_rows(spark: SparkSession, folder: str, season: str) -> DataFrame:
    return get_season_rows(
        ingest_games(spark, folder, season), _read_box_scores(spark, folder)
    )
