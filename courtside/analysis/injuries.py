"""Current injuries, injury spells and games played while injured.

Reports are first aggregated to one status per player and day, so window partition sizes are bounded by
the number of days, regardless of how many reports a player has.
"""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.analysis.facts import current_lines, join_game_columns
from courtside.functions.logic import all_not_null
from courtside.functions.text import format_date_or_tbd
from courtside.operators.joins import as_of_join, lookup_join
from courtside.reports.league import join_players_to_teams
from courtside.schema import AVAILABLE, STATUSES


def is_valid_report() -> Column:
    """Return whether a report has a player id, a report date and one of the four valid statuses."""
    return all_not_null("player_id", "report_date", "status") & F.col("status").isin(
        *STATUSES
    )


def get_latest_statuses(
    injuries: DataFrame, previous_statuses: DataFrame | None = None
) -> DataFrame:
    """Return each player's most severe status on their latest report date, along with their first report date.

    For incremental updates, pass an earlier result as `previous_statuses` to avoid rereading old reports.
    """
    reports = injuries.filter(is_valid_report()).withColumn(
        "first_report_date", F.col("report_date")
    )
    if previous_statuses is not None:
        reports = reports.unionByName(previous_statuses, allowMissingColumns=True)
    latest_report = F.max(
        F.struct(
            "report_date", _status_severity().alias("severity"), "expected_return_date"
        )
    )
    return reports.groupBy("player_id").agg(
        latest_report.report_date.alias("report_date"),
        _severity_to_status(latest_report.severity).alias("status"),
        latest_report.expected_return_date.alias("expected_return_date"),
        F.min("first_report_date").alias("first_report_date"),
    )


def get_current_injuries(
    injuries: DataFrame, players: DataFrame, teams: DataFrame
) -> DataFrame:
    """Return players whose latest status is not "Available"."""
    injured = get_latest_statuses(injuries).filter(F.col("status") != AVAILABLE)
    expected_return = format_date_or_tbd(F.col("expected_return_date")).alias(
        "expected_return"
    )
    return injured.join(join_players_to_teams(players, teams), "player_id").select(
        "player_id", "player", "team", "report_date", "status", expected_return
    )


def compute_injury_spells(
    injuries: DataFrame, players: DataFrame, games: DataFrame
) -> DataFrame:
    """Compute injury spells, from the first report to the next "Available" report, and count the team's games in each."""
    # All reports in a spell share the same next "Available" date, so it serves as the grouping key.
    latest_first_window = Window.partitionBy("player_id").orderBy(F.desc("report_date"))
    next_available_date = F.min(
        F.when(F.col("status") == AVAILABLE, F.col("report_date"))
    ).over(latest_first_window)
    spells = (
        _aggregate_daily_statuses(injuries)
        .withColumn("end_date", next_available_date)
        .filter(F.col("status") != AVAILABLE)
        .groupBy("player_id", "end_date")
        .agg(
            F.min("report_date").alias("start_date"),
            _severity_to_status(F.max(_status_severity())).alias("worst_status"),
        )
        .withColumn("days_out", F.datediff("end_date", "start_date").cast("bigint"))
        .select("player_id", "start_date", "end_date", "days_out", "worst_status")
    )

    # Subtract the team's cumulative game count before the start date from the count before the end date. This
    # takes two as-of lookups per spell and avoids a range join against the whole schedule.
    def build_boundary(day: Column, sign: int) -> Column:
        return F.struct(day.alias("day"), F.lit(sign).alias("sign"))

    boundaries = F.array(
        build_boundary(F.col("start_date"), -1),
        build_boundary(F.coalesce("end_date", F.lit(datetime.date.max)), 1),
    )
    spells_with_team = lookup_join(
        spells, players.select("player_id", "team_id"), ["player_id"], "left"
    )
    boundary_counts = as_of_join(
        spells_with_team.select("*", F.inline(boundaries)),
        _compute_cumulative_games(games),
        "team_id",
        day="day",
        since="morning",
    )
    team_games = F.sum(boundary_counts.sign * F.zeroifnull("games_so_far")).alias(
        "team_games"
    )
    return boundary_counts.groupBy(*spells.columns).agg(team_games)


def find_lines_while_injured(
    lines: DataFrame, games: DataFrame, injuries: DataFrame
) -> DataFrame:
    """Return stat lines where the player's latest status on or before the game date was not "Available"."""
    output_columns = [
        "player_id",
        "game_id",
        "game_date",
        "report_date",
        "status",
        "minutes_played",
        "points",
    ]
    lines_with_date = join_game_columns(current_lines(lines), games, "game_date")
    lines_with_status = as_of_join(
        lines_with_date,
        _aggregate_daily_statuses(injuries),
        "player_id",
        day="game_date",
        since="report_date",
    )
    return lines_with_status.filter(F.col("status") != AVAILABLE).select(
        *output_columns
    )


def _aggregate_daily_statuses(injuries: DataFrame) -> DataFrame:
    by_player_day = injuries.filter(is_valid_report()).groupBy(
        "player_id", "report_date"
    )
    return by_player_day.agg(
        _severity_to_status(F.max(_status_severity())).alias("status")
    )


def _compute_cumulative_games(games: DataFrame) -> DataFrame:
    """Compute each team's cumulative game count, effective the day after each game date."""
    team_id = F.explode(
        F.array_distinct(F.array("home_team_id", "away_team_id"))
    ).alias("team_id")
    team_dates = games.select(
        team_id, F.date_add("game_date", 1).alias("morning")
    ).filter(all_not_null("team_id", "morning"))
    cumulative_count = F.sum("count").over(
        Window.partitionBy("team_id").orderBy("morning")
    )
    return (
        team_dates.groupBy("team_id", "morning")
        .count()
        .select("team_id", "morning", cumulative_count.alias("games_so_far"))
    )


def _status_severity() -> Column:
    return F.array_position(F.lit(list(STATUSES)), F.col("status")).cast("int")


def _severity_to_status(severity: Column) -> Column:
    return F.element_at(F.lit(list(STATUSES)), severity)
