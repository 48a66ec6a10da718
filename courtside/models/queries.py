"""Query entry points that run the ratings and models on a folder of tables."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from courtside.ingest.box_scores import union_layouts
from courtside.models import forecasts, likeness, positions, ratings, regression
from courtside.models.forecasts import DEFAULT_CUTOFF
from courtside.schema import (
    BOX_V2,
    BOX_V3,
    GAME_LOG,
    GAMES,
    INJURIES,
    LINES,
    PLAYERS,
    SEASON_METRICS,
)
from courtside.sources.tables import read_table, read_tables


def team_adjusted_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Rate teams per season by scoring margin, adjusted for opponent strength."""
    return ratings.compute_adjusted_margins(read_table(spark, folder, GAMES))


def team_elo(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each team's monthly Elo rating."""
    return ratings.compute_monthly_elo(read_table(spark, folder, GAMES))


def player_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each player's effect on the final margin, adjusted for teammates and opponents."""
    game_log, box_v3, box_v2 = read_tables(spark, folder, GAME_LOG, BOX_V3, BOX_V2)
    return ratings.estimate_player_impact(game_log, union_layouts(box_v3, box_v2))


def points_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Regress points on minutes played, with and without the other measures."""
    return regression.points_regression(read_table(spark, folder, LINES))


def home_win_model(
    spark: SparkSession, folder: str, cutoff: datetime.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict home win probabilities for later games from a model trained on earlier ones, split at `cutoff`."""
    return forecasts.predict_home_wins(read_table(spark, folder, GAMES), cutoff)


def next_game_points(
    spark: SparkSession, folder: str, cutoff: datetime.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast each player's points in later games, using only data available before each game."""
    return forecasts.predict_next_game_points(
        *read_tables(spark, folder, LINES, GAMES), cutoff
    )


def return_date_model(
    spark: SparkSession, folder: str, cutoff: datetime.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict days out from an injury report's status and text."""
    return forecasts.days_out(read_table(spark, folder, INJURIES), cutoff)


def position_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict positions from height, weight and playing statistics, to impute those missing after an import."""
    return positions.predict_positions(*read_tables(spark, folder, PLAYERS, LINES))


def player_archetypes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster players into five archetypes by per-minute production."""
    return likeness.cluster_archetypes(read_table(spark, folder, LINES))


def similar_players(spark: SparkSession, folder: str, limit: int = 5) -> DataFrame:
    """Find the players most similar to each player within a season, by advanced metrics."""
    return likeness.find_similar_players(
        read_table(spark, folder, SEASON_METRICS), limit
    )
