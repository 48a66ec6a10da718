"""Team, player and injury queries over a folder of tables."""

from pyspark.sql import DataFrame, SparkSession

from courtside.analysis import estimates, injuries, teammates, teams
from courtside.ingest.box_scores import union_layouts
from courtside.schema import (
    BOX_V2,
    BOX_V3,
    GAME_LOG,
    GAMES,
    INJURIES,
    LINES,
    PLAYERS,
    SEASON_METRICS,
    TEAMS,
)
from courtside.sources.tables import read_table, read_tables


def team_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute season standings with each team's division and conference rank."""
    return teams.compute_standings(*read_tables(spark, folder, GAMES, TEAMS))


def scoring_vs_winning(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate team scoring and shooting with win percentage."""
    return teams.correlate_scoring_with_wins(
        *read_tables(spark, folder, LINES, PLAYERS, TEAMS, GAMES)
    )


def league_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up scoring and shooting per season by team, division, conference and league."""
    return teams.compute_league_rollup(
        *read_tables(spark, folder, LINES, GAMES, PLAYERS, TEAMS)
    )


def team_win_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each team's longest winning and losing streaks and its final streak per season."""
    return teams.compute_win_streaks(read_table(spark, folder, GAMES))


def head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the all-time record for each pair of teams that have played each other."""
    return teams.compute_head_to_head(read_table(spark, folder, GAMES))


def rest_day_results(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate home and away results by days of rest before the game."""
    return teams.aggregate_results_by_rest_days(read_table(spark, folder, GAMES))


def team_game_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-game team averages from the box-score feeds."""
    return teams.compute_game_averages(
        union_layouts(*read_tables(spark, folder, BOX_V3, BOX_V2))
    )


def schedule_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find the groups of teams connected by each season's games."""
    return teams.find_schedule_groups(*read_tables(spark, folder, GAMES, TEAMS))


def teammate_pairs(spark: SparkSession, folder: str, limit: int = 5) -> DataFrame:
    """Find each team's highest-scoring player pairs."""
    return teammates.find_top_pairs(
        union_layouts(*read_tables(spark, folder, BOX_V3, BOX_V2)), limit
    )


def current_injuries(spark: SparkSession, folder: str) -> DataFrame:
    """List players who are still injured according to their latest report."""
    return injuries.get_current_injuries(
        *read_tables(spark, folder, INJURIES, PLAYERS, TEAMS)
    )


def injury_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Compute injury spells and the number of team games during each."""
    return injuries.compute_injury_spells(
        *read_tables(spark, folder, INJURIES, PLAYERS, GAMES)
    )


def lines_while_injured(spark: SparkSession, folder: str) -> DataFrame:
    """Find stat lines for games played while on the injury report."""
    return injuries.find_lines_while_injured(
        *read_tables(spark, folder, LINES, GAMES, INJURIES)
    )


def approx_stat_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the quartiles and 99th percentile of the five measures per season."""
    return estimates.estimate_stat_quantiles(*read_tables(spark, folder, LINES, GAMES))


def approx_active_players(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct active players per month, per season and overall."""
    return estimates.estimate_active_players(*read_tables(spark, folder, LINES, GAMES))
