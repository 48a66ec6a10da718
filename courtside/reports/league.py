"""Leaderboards and listings built from the league tables.

Rows are included only if they have a matching player, team and, where the report shows it, game. For reports that
take a `scope`, those columns partition the tables into independent leagues, each with its own report.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.arithmetic import exact_ratio
from courtside.functions.text import format_date_or_tbd, display_name
from courtside.operators.joins import lookup_join
from courtside.operators.ranking import get_top_n
from courtside.operators.sequences import number_rows
from courtside.reports.totals import AVERAGED_COLUMNS, team_totals
from courtside.schema import AVAILABLE, MEASURES, METRICS
from courtside.sources.scratch import materialize
from courtside.sources.tables import League

_SCORING_COLUMNS = ("game_date", "points", "rebounds", "assists")
_INJURY_COLUMNS = ("status", "description", "expected_return")
_RATING_COLUMNS = ("true_shooting_pct", "player_efficiency_rating", "offensive_rating")


def join_players_to_teams(
    players: DataFrame, teams: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Inner join players to teams, adding the display name as `player` and the team abbreviation as `team`."""
    abbreviations = teams.select(*scope, "team_id", F.col("abbreviation").alias("team"))
    return lookup_join(players, abbreviations, [*scope, "team_id"]).withColumn(
        "player", display_name()
    )


def with_player_and_team(
    df: DataFrame, players: DataFrame, teams: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Add `player` and `team` by joining on `player_id`, dropping rows with no matching player or team."""
    player_lookup = join_players_to_teams(players, teams, scope).select(
        *scope, "player_id", "player", "team"
    )
    return lookup_join(df, player_lookup, [*scope, "player_id"])


def roster(players: DataFrame, teams: DataFrame) -> DataFrame:
    """Return all players with their position and team, ordered by team and last name."""
    sorted_players = join_players_to_teams(players, teams).orderBy(
        "team", "last_name", "player_id"
    )
    return sorted_players.select("player_id", "player", "position", "team")


def get_top_lines_by_points(lines: DataFrame, limit: int = 5) -> DataFrame:
    """Return the highest-scoring stat lines, without requiring a matching player or game."""
    return get_top_n(lines, _order_by_points(), limit).select(
        "place", "player_id", "game_id", "points"
    )


def top_scoring(
    lines: DataFrame,
    players: DataFrame,
    teams: DataFrame,
    games: DataFrame,
    limit: int = 5,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return the top single-game scoring performances, breaking ties by lowest `stat_id`."""
    dimensions = {
        "player_id": players.select(
            *scope, "player_id", "team_id", display_name().alias("player")
        ),
        "team_id": teams.select(*scope, "team_id", F.col("abbreviation").alias("team")),
        "game_id": games.select(*scope, "game_id", "game_date"),
    }
    for join_key, dimension_df in dimensions.items():
        lines = lines.join(dimension_df, [*scope, join_key])
    top_lines = get_top_n(lines, _order_by_points(), limit, per=scope)
    return top_lines.select(*scope, "place", "player", "team", *_SCORING_COLUMNS)


def team_summary(lines: DataFrame, players: DataFrame, teams: DataFrame) -> DataFrame:
    """Return team averages per stat line and field goal percentage, rounded half up, highest average points first."""

    def round_ratio(numerator: str, denominator: str, places: int) -> Column:
        return F.round(exact_ratio(F.col(numerator), F.col(denominator)), places).cast(
            "double"
        )

    summary = team_totals(lines, players, teams).select(
        "team_id",
        "team",
        *(
            round_ratio(stat, f"lines_with_{stat}", 2).alias(f"average_{stat}")
            for stat in AVERAGED_COLUMNS
        ),
        round_ratio("field_goals_made", "field_goals_attempted", 3).alias(
            "field_goal_pct"
        ),
    )
    return summary.orderBy(F.desc("average_points"), "team_id")


def injury_report(
    injuries: DataFrame, players: DataFrame, teams: DataFrame
) -> DataFrame:
    """Return injury reports not marked "Available", newest first. Later reports do not supersede earlier ones."""
    # The partition ID only salts the sort, spreading heavily duplicated keys across tasks to avoid skew.
    sorted_injuries = _enrich_injuries(injuries, players, teams).orderBy(
        *_order_by_report_date(), F.spark_partition_id()
    )
    return sorted_injuries.select("player", "team", "report_date", *_INJURY_COLUMNS)


def game_results(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Return games between known teams, oldest first. The winner is the away team unless the home score is higher."""
    for side in ("home", "away"):
        team_lookup = teams.select(
            F.col("team_id").alias(f"{side}_team_id"),
            F.col("abbreviation").alias(f"{side}_team"),
        )
        games = lookup_join(games, team_lookup, [f"{side}_team_id"])
    winner = F.when(games.home_score > games.away_score, games.home_team).otherwise(
        games.away_team
    )
    return games.orderBy("game_date", "game_id").select(
        "game_date",
        "away_team",
        "away_score",
        "home_team",
        "home_score",
        winner.alias("winner"),
    )


def advanced_leaders(
    metrics: DataFrame, players: DataFrame, teams: DataFrame
) -> DataFrame:
    """Rank all player seasons by offensive rating."""
    output_columns = ["player", "team", *METRICS]
    seasons = with_player_and_team(metrics, players, teams).select(
        "metric_id", *output_columns
    )
    return number_rows(seasons, _order_by_offensive_rating(), "place").select(
        "place", *output_columns
    )


def offensive_leaders(
    metrics: DataFrame,
    players: DataFrame,
    teams: DataFrame,
    limit: int = 10,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return the player seasons with the highest offensive rating."""
    top_seasons = get_top_n(
        with_player_and_team(metrics, players, teams, scope),
        _order_by_offensive_rating(),
        limit,
        per=scope,
    )
    return top_seasons.select(*scope, "place", "player", "team", *_RATING_COLUMNS)


def player_game_lines(
    lines: DataFrame, players: DataFrame, teams: DataFrame
) -> DataFrame:
    """Return each stat line with its player, team and five measures, for downstream analysis."""
    # Materialize the lookup: Spark cannot estimate a join's size and would shuffle the lines even for a few thousand names.
    player_lookup = materialize(
        join_players_to_teams(players, teams).select("player_id", "player", "team")
    )
    return lookup_join(lines, player_lookup, ["player_id"]).select(
        "player", "team", *MEASURES
    )


def get_rostered_player_lines(
    lines: DataFrame, players: DataFrame, teams: DataFrame
) -> DataFrame:
    """Return the rows of `player_game_lines` without the name columns, which the statistical reports do not need."""
    rostered_players = lookup_join(
        players, teams.select("team_id"), ["team_id"], "left_semi"
    )
    return lookup_join(
        lines, rostered_players.select("player_id"), ["player_id"], "left_semi"
    ).select(*MEASURES)


def build_headline_reports(league: League, scope: Sequence[str] = ()) -> DataFrame:
    """Union the top scoring, injury and offensive leader reports for display after a load.

    Rows are numbered by `row_no` within each `report`. Columns that do not apply to a report are null.
    """
    dimensions = league["players"], league["teams"]
    scoring_df = top_scoring(
        league["player_game_stats"], *dimensions, league["games"], scope=scope
    )
    injuries_df = number_rows(
        _enrich_injuries(league["injuries"], *dimensions, scope),
        _order_by_report_date(),
        "place",
        scope,
    )
    leaders_df = offensive_leaders(
        league["advanced_player_metrics"], *dimensions, scope=scope
    )

    def build_section(
        report_name: str, df: DataFrame, output_columns: Sequence[str]
    ) -> DataFrame:
        return df.select(
            *scope,
            F.lit(report_name).alias("report"),
            df.place.alias("row_no"),
            "player",
            "team",
            *output_columns,
        )

    return (
        build_section("top_scoring", scoring_df, _SCORING_COLUMNS)
        .unionByName(
            build_section("injuries", injuries_df, _INJURY_COLUMNS),
            allowMissingColumns=True,
        )
        .unionByName(
            build_section("offensive_leaders", leaders_df, _RATING_COLUMNS),
            allowMissingColumns=True,
        )
    )


def _enrich_injuries(
    injuries: DataFrame, players: DataFrame, teams: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    enriched_df = with_player_and_team(
        injuries.filter(F.col("status") != AVAILABLE), players, teams, scope
    )
    return enriched_df.withColumn(
        "expected_return", format_date_or_tbd(F.col("expected_return_date"))
    )


def _order_by_points() -> list[Column]:
    return [F.desc("points"), F.asc("stat_id")]


def _order_by_report_date() -> list[Column]:
    return [F.desc("report_date"), F.asc("injury_id")]


def _order_by_offensive_rating() -> list[Column]:
    return [F.desc("offensive_rating"), F.asc("metric_id")]
