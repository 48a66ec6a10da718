"""Business rules shared by all analyses: stat line deduplication, completed games and game outcomes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.logic import all_not_null
from courtside.ingest.box_scores import get_corrected_lines, filter_to_preferred_layout
from courtside.operators.joins import lookup_join
from courtside.operators.ranking import get_latest_records


def current_lines(lines: DataFrame) -> DataFrame:
    """Return the latest stat line per game and player. A correction has a higher `stat_id` and supersedes the original."""
    return get_latest_records(
        lines.filter(all_not_null("game_id", "player_id")),
        ["game_id", "player_id"],
        "stat_id",
    )


def current_metrics(metrics: DataFrame) -> DataFrame:
    """Return the latest metrics record per player and season."""
    return get_latest_records(
        metrics.filter(all_not_null("player_id", "season")),
        ["player_id", "season"],
        "metric_id",
    )


def join_game_columns(lines: DataFrame, games: DataFrame, *columns: str) -> DataFrame:
    """Join the given game columns onto stat lines, dropping lines with no matching game or a null in those columns."""
    return lookup_join(
        lines,
        games.filter(all_not_null(*columns)).select("game_id", *columns),
        ["game_id"],
    )


def get_team_lines(box_scores: DataFrame) -> DataFrame:
    """Return corrected feed lines with a non-null `team_id`. Unlike stored lines, they record the team at game time."""
    return get_corrected_lines(filter_to_preferred_layout(box_scores)).filter(
        F.isnotnull("team_id")
    )


def is_completed_game() -> Column:
    """Return whether a game has both scores and two different teams."""
    return all_not_null("home_score", "away_score") & (
        F.col("home_team_id") != F.col("away_team_id")
    )


def home_won() -> Column:
    """Return whether the home team outscored the away team. A tie counts as an away win."""
    return F.col("home_score") > F.col("away_score")


def appearances(games: DataFrame) -> DataFrame:
    """Explode each completed game into two rows, one per team."""

    def build_team_struct(venue: str, opponent_venue: str, won: Column) -> Column:
        return F.struct(
            F.lit(venue).alias("venue"),
            F.col(f"{venue}_team_id").alias("team_id"),
            F.col(f"{opponent_venue}_team_id").alias("opponent_id"),
            F.col(f"{venue}_score").alias("points_for"),
            F.col(f"{opponent_venue}_score").alias("points_against"),
            won.alias("won"),
        )

    team_structs = F.array(
        build_team_struct("home", "away", home_won()),
        build_team_struct("away", "home", ~home_won()),
    )
    team_games = games.filter(is_completed_game()).select(
        "game_id", "game_date", "season", F.inline(team_structs)
    )
    return team_games.withColumn(
        "margin", team_games.points_for - team_games.points_against
    )
