"""Additive stat line totals that roll up from players to teams to leagues, and across seasons.

Reports pre-aggregate stat lines per player before joining. This avoids shuffling the largest table and prevents
skew, even if one player accounts for a third of its rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.statistics import sample_deviation

AVERAGED_COLUMNS = ("points", "rebounds", "assists")
SUMMED_COLUMNS = (*AVERAGED_COLUMNS, "field_goals_made", "field_goals_attempted")
TOTAL_COLUMNS = (
    "lines",
    *SUMMED_COLUMNS,
    *(f"lines_with_{stat}" for stat in AVERAGED_COLUMNS),
    "squared_points",
)


def aggregate_line_totals(lines: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Compute `TOTAL_COLUMNS` for each group of stat lines. Each sum ignores nulls independently."""
    return lines.groupBy(*group_columns).agg(
        F.count("*").alias("lines"),
        *(F.sum(stat).alias(stat) for stat in SUMMED_COLUMNS),
        *(F.count(stat).alias(f"lines_with_{stat}") for stat in AVERAGED_COLUMNS),
        F.sum(F.col("points") * F.col("points")).alias("squared_points"),
    )


def build_rollup_aggregates() -> list[Column]:
    """Build aggregate expressions that roll totals up to a coarser grain."""
    return [F.sum(column).alias(column) for column in TOTAL_COLUMNS]


def team_totals(lines: DataFrame, players: DataFrame, teams: DataFrame) -> DataFrame:
    """Return each known team's totals and abbreviation (`team`), attributing all lines to the player's current team."""
    totals_by_player = aggregate_line_totals(lines, ["player_id"]).join(
        players.select("player_id", "team_id"), "player_id"
    )
    totals_by_team = totals_by_player.groupBy("team_id").agg(*build_rollup_aggregates())
    return totals_by_team.join(
        teams.select("team_id", F.col("abbreviation").alias("team")), "team_id"
    )


def average_from_totals(stat: str) -> Column:
    """Compute the mean of `stat` from aggregated totals, counting only lines where it is not null."""
    return F.try_divide(stat, f"lines_with_{stat}")


def field_goal_pct() -> Column:
    """Compute the fraction of field goals made from aggregated totals, or null if there are no attempts."""
    return F.try_divide("field_goals_made", "field_goals_attempted")


def build_consistency_metrics() -> dict[str, Column]:
    """Build the three averages and the sample standard deviation of points from totals, keyed by column name."""
    points_stddev = sample_deviation(
        F.col("lines_with_points"), F.col("points"), F.col("squared_points")
    )
    return {
        "average_points": average_from_totals("points"),
        "points_standard_deviation": points_stddev,
        "average_rebounds": average_from_totals("rebounds"),
        "average_assists": average_from_totals("assists"),
    }
