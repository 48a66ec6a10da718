"""Standard report queries over a folder of league tables."""

from pyspark.sql import DataFrame, SparkSession

from courtside.plans.layouts import LINES_BY_POINTS
from courtside.plans.lookups import get_top_scoring_lines
from courtside.reports import league, statistics
from courtside.reports.ad_hoc import PLAYER_GAME_CONTEXT_SQL, run_sql
from courtside.schema import (
    GAMES,
    INJURIES,
    LINES,
    MEASURES,
    PLAYERS,
    SEASON_METRICS,
    TEAMS,
)
from courtside.sources.store import Store
from courtside.sources.tables import read_table, read_tables


def top_scoring(spark: SparkSession, folder: str, limit: int = 5) -> DataFrame:
    """Return the top single-game scoring performances, with player, team and date."""
    return league.top_scoring(
        *read_tables(spark, folder, LINES, PLAYERS, TEAMS, GAMES), limit
    )


def top_point_lines(spark: SparkSession, folder: str, limit: int = 5) -> DataFrame:
    """Return the highest-scoring stat lines with IDs and no joins. Uses the store's sorted copy if it is up to date."""
    store = Store(spark, folder)
    if LINES_BY_POINTS.is_current(store):
        return league.get_top_lines_by_points(
            get_top_scoring_lines(store, limit), limit
        )
    return league.get_top_lines_by_points(read_table(spark, folder, LINES), limit)


def team_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's averages per stat line and its field goal percentage."""
    return league.team_summary(*read_tables(spark, folder, LINES, PLAYERS, TEAMS))


def injury_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return injury reports not marked "Available", newest first."""
    return league.injury_report(*read_tables(spark, folder, INJURIES, PLAYERS, TEAMS))


def game_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return all games with teams, scores and winner, oldest first."""
    return league.game_results(*read_tables(spark, folder, GAMES, TEAMS))


def advanced_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Return all player seasons with their five metrics, ranked by offensive rating."""
    return league.advanced_leaders(
        *read_tables(spark, folder, SEASON_METRICS, PLAYERS, TEAMS)
    )


def offensive_leaders(spark: SparkSession, folder: str, limit: int = 10) -> DataFrame:
    """Return the player seasons with the highest offensive rating."""
    return league.offensive_leaders(
        *read_tables(spark, folder, SEASON_METRICS, PLAYERS, TEAMS), limit
    )


def roster(spark: SparkSession, folder: str) -> DataFrame:
    """Return all players with their position and team, ordered by team and last name."""
    return league.roster(*read_tables(spark, folder, PLAYERS, TEAMS))


def player_game_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stat line with its player name, team and five measures."""
    return league.player_game_lines(*read_tables(spark, folder, LINES, PLAYERS, TEAMS))


def stat_summary(spark: SparkSession, folder: str, places: int | None = 2) -> DataFrame:
    """Return summary statistics for minutes, points, rebounds, assists and turnovers; unrounded if `places` is None."""
    lines = league.get_rostered_player_lines(
        *read_tables(spark, folder, LINES, PLAYERS, TEAMS)
    )
    return statistics.describe(lines, MEASURES, places)


def stat_correlations(
    spark: SparkSession, folder: str, places: int | None = 3
) -> DataFrame:
    """Return the correlation matrix of minutes, points, rebounds, assists and turnovers; unrounded if `places` is None."""
    lines = league.get_rostered_player_lines(
        *read_tables(spark, folder, LINES, PLAYERS, TEAMS)
    )
    return statistics.correlation_matrix(lines, MEASURES, places)


def player_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Return the game count, averages and standard deviation of points for each player name."""
    return statistics.player_consistency(
        *read_tables(spark, folder, LINES, PLAYERS, TEAMS)
    )


def sql_player_game_context(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stat line with its team, game outcome and season efficiency metrics, using Spark SQL."""
    return run_sql(spark, folder, PLAYER_GAME_CONTEXT_SQL)
