"""Team standings, win-loss records and scoring statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.analysis.facts import appearances, get_team_lines, join_game_columns
from courtside.functions.logic import all_not_null
from courtside.functions.statistics import correlation, varies
from courtside.operators.components import connected_components
from courtside.operators.joins import lookup_join
from courtside.operators.sequences import running, total
from courtside.reports.totals import (
    build_rollup_aggregates,
    average_from_totals,
    field_goal_pct,
    aggregate_line_totals,
    team_totals,
)
from courtside.schema import COUNTING_STATS

# Division label of the placeholder team id shared by all unrelated guest teams.
GUEST_LABEL = "Guests"
# Rest days are capped at this value.
_FULL_REST_DAYS = 7


def compute_standings(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Compute each known team's season record, ranked by win percentage within its conference and division."""
    records = (
        appearances(games.filter(F.isnotnull("season")))
        .groupBy("season", "team_id")
        .agg(
            F.count_if("won").alias("wins"),
            F.count_if(~F.col("won")).alias("losses"),
            F.sum("points_for").alias("points_for"),
            F.sum("points_against").alias("points_against"),
            (F.count_if("won") / F.count("*")).alias("win_pct"),
        )
    )
    team_lookup = teams.select(
        "team_id", F.col("abbreviation").alias("team"), "conference", "division"
    )
    standings = records.join(team_lookup, "team_id").select(
        "season", *team_lookup.columns, *records.columns[2:]
    )

    # Tied teams share a rank, so rank distinct win percentages to keep window partitions small. A conference
    # can have any number of teams, but the season length allows only a few thousand distinct percentages.
    def compute_ranks(group_keys: Sequence[str], rank_column: str) -> DataFrame:
        preceding_window = (
            Window.partitionBy(*group_keys)
            .orderBy(F.desc("win_pct"))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        win_pct_counts = standings.groupBy(*group_keys, "win_pct").count()
        return win_pct_counts.select(
            *group_keys,
            "win_pct",
            (1 + F.zeroifnull(F.sum("count").over(preceding_window))).alias(
                rank_column
            ),
        )

    conference_keys = ["season", "conference"]
    ranked = standings
    for group_keys, rank_column in (
        (conference_keys, "conference_rank"),
        ([*conference_keys, "division"], "division_rank"),
    ):
        ranked = lookup_join(
            ranked,
            compute_ranks(group_keys, rank_column),
            [*group_keys, "win_pct"],
            match_nulls=True,
        )
    return ranked


def correlate_scoring_with_wins(
    lines: DataFrame, players: DataFrame, teams: DataFrame, games: DataFrame
) -> DataFrame:
    """Compute the correlation and linear regression of team win percentage against scoring and against shooting."""
    win_shares = (
        appearances(games)
        .groupBy("team_id")
        .agg((F.count_if("won") / F.count("*")).alias("win_share"))
    )
    win_share = F.col("win_share")

    def fit_regression(name: str, measure: Column) -> Column:
        has_variance = varies(measure, win_share)
        return F.struct(
            F.lit(name).alias("measure"),
            F.count(measure).alias("teams"),
            correlation(measure, win_share).alias("correlation"),
            F.when(has_variance, F.regr_slope(win_share, measure)).alias("slope"),
            F.when(has_variance, F.regr_intercept(win_share, measure)).alias(
                "intercept"
            ),
        )

    regressions = F.array(
        fit_regression("average_points", average_from_totals("points")),
        fit_regression("field_goal_pct", field_goal_pct()),
    )
    return (
        team_totals(lines, players, teams)
        .join(win_shares, "team_id")
        .agg(regressions.alias("fits"))
        .select(F.inline("fits"))
    )


def compute_league_rollup(
    lines: DataFrame, games: DataFrame, players: DataFrame, teams: DataFrame
) -> DataFrame:
    """Roll up scoring and shooting per season at the team, division, conference and league levels."""
    by_team = (
        aggregate_line_totals(
            join_game_columns(lines, games, "season"), ["season", "player_id"]
        )
        .join(players.select("player_id", "team_id"), "player_id")
        .groupBy("season", "team_id")
        .agg(F.count("*").alias("players"), *build_rollup_aggregates())
        .join(teams.select("team_id", "conference", "division"), "team_id")
    )
    levels = ["season", "conference", "division", "team_id"]
    tier = (
        F.when(F.grouping("conference") == 1, "league")
        .when(F.grouping("division") == 1, "conference")
        .when(F.grouping("team_id") == 1, "division")
        .otherwise("team")
    )
    # Each player belongs to one team, so player counts are additive and no distinct count is needed.
    grouped = by_team.groupingSets(
        [levels[:depth] for depth in range(1, len(levels) + 1)], *levels
    )
    return grouped.agg(
        tier.alias("tier"),
        F.sum("players").alias("players"),
        *build_rollup_aggregates(),
    ).select(
        "season",
        "tier",
        *levels[1:],
        "lines",
        "players",
        average_from_totals("points").alias("average_points"),
        field_goal_pct().alias("field_goal_pct"),
    )


def compute_win_streaks(games: DataFrame) -> DataFrame:
    """Compute each team's longest winning and losing streaks and its final streak (negative for losses) per season."""
    team_season_keys = ["season", "team_id"]
    team_games = appearances(games.filter(all_not_null("season", "game_date"))).select(
        *team_season_keys, "game_date", "game_id", "won"
    )
    won = F.col("won")
    running_totals = running(
        team_games,
        team_season_keys,
        ["game_date", "game_id"],
        wins=total(won.cast("int")),
        game_no=total(F.lit(1)),
    )
    # Gaps and islands: the cumulative loss count is constant during a winning streak, and vice versa.
    streak_key = F.when(won, running_totals.game_no - running_totals.wins).otherwise(
        running_totals.wins
    )
    streaks = running_totals.groupBy(*team_season_keys, "won", streak_key).agg(
        F.count("*").alias("length"), F.max("game_no").alias("end")
    )
    return streaks.groupBy(*team_season_keys).agg(
        F.sum("length").alias("games"),
        F.max(F.when(won, streaks.length).otherwise(0)).alias("longest_wins"),
        F.max(F.when(~won, streaks.length).otherwise(0)).alias("longest_losses"),
        F.max_by(F.when(won, streaks.length).otherwise(-streaks.length), "end").alias(
            "final_streak"
        ),
    )


def compute_head_to_head(games: DataFrame) -> DataFrame:
    """Compute the all-time record for each pair of teams that have played each other. `team_a` has the lower id."""
    matchups = appearances(games).withColumnsRenamed(
        {"team_id": "team_a", "opponent_id": "team_b"}
    )
    winner = F.when(matchups.won, matchups.team_a).otherwise(matchups.team_b)
    return (
        matchups.filter(matchups.team_a < matchups.team_b)
        .groupBy("team_a", "team_b")
        .agg(
            F.count("*").alias("games"),
            F.count_if("won").alias("a_wins"),
            F.count_if(~matchups.won).alias("b_wins"),
            F.sum("points_for").alias("a_points"),
            F.sum("points_against").alias("b_points"),
            F.max("game_date").alias("last_game_date"),
            F.max_by(winner, F.struct("game_date", "game_id")).alias("last_winner"),
        )
    )


def aggregate_results_by_rest_days(games: DataFrame) -> DataFrame:
    """Aggregate wins and margin by season, venue and days since the team's previous game (null for its season opener)."""
    team_day_keys = ["season", "team_id", "game_date"]
    team_games = appearances(games.filter(all_not_null("season", "game_date")))
    # Only a team's first game of the day can follow a rest period, so the window runs over distinct game dates.
    previous_game_date = F.lag("game_date").over(
        Window.partitionBy("season", "team_id").orderBy("game_date")
    )
    team_days = (
        team_games.groupBy(*team_day_keys)
        .agg(F.min("game_id").alias("first_game_id"))
        .withColumn("rest", F.datediff("game_date", previous_game_date))
    )
    gap_days = (
        F.when(F.col("game_id") != F.col("first_game_id"), 0)
        .when(F.col("rest") > _FULL_REST_DAYS, _FULL_REST_DAYS)
        .otherwise(F.col("rest"))
    )
    return (
        lookup_join(team_games, team_days, team_day_keys)
        .groupBy("season", "venue", gap_days.cast("bigint").alias("gap_days"))
        .agg(
            F.count("*").alias("appearances"),
            F.count_if("won").alias("wins"),
            F.avg("margin").alias("average_margin"),
        )
    )


def compute_game_averages(box_scores: DataFrame) -> DataFrame:
    """Compute per-game team averages from the feeds, which attribute pre-trade stat lines to the player's former team."""
    stat_sums = (F.sum(stat).alias(stat) for stat in COUNTING_STATS)
    team_games = (
        get_team_lines(box_scores).groupBy("team_id", "api_game_id").agg(*stat_sums)
    )

    def compute_shooting_pct(shot_type: str) -> Column:
        return F.try_divide(F.sum(f"{shot_type}_made"), F.sum(f"{shot_type}_attempted"))

    return team_games.groupBy("team_id").agg(
        F.count("*").alias("games"),
        *(
            F.avg(stat).alias(f"{stat}_per_game")
            for stat in ("points", "rebounds", "assists", "turnovers")
        ),
        compute_shooting_pct("field_goals").alias("field_goal_pct"),
        compute_shooting_pct("three_points").alias("three_point_pct"),
        compute_shooting_pct("free_throws").alias("free_throw_pct"),
        F.max("points").alias("best_points"),
    )


def find_schedule_groups(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Find the connected components of each season's schedule. Team records are comparable only within a component.

    The shared guest team id is excluded because it would connect otherwise unrelated components.
    """
    league_teams = teams.filter(~F.col("division").eqNullSafe(GUEST_LABEL))
    edges = (
        games.filter(F.isnotnull("season"))
        .select("season", "home_team_id", "away_team_id")
        .distinct()
    )
    for join_key in ("home_team_id", "away_team_id"):
        edges = lookup_join(
            edges,
            league_teams.select(F.col("team_id").alias(join_key)),
            [join_key],
            "left_semi",
        )
    components = connected_components(
        edges, "home_team_id", "away_team_id", per=["season"]
    )
    components = components.withColumnsRenamed(
        {"node": "team_id", "component": "group_id"}
    )
    component_sizes = components.groupBy("season", "group_id").agg(
        F.count("*").alias("group_size")
    )
    return lookup_join(components, component_sizes, ["season", "group_id"])
