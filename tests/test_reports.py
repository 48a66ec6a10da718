"""Tests for reports against hand-computed results, plus row order and query plans, which the SQL comparison misses."""

from datetime import date

import pandas as pd
import pytest

from courtside.analysis import teammates
from courtside.ingest.box_scores import union_layouts
from courtside.ingest.queries import ingest_advanced_metrics
from courtside.operators.sequences import number_rows
from courtside.reports import queries, statistics
from courtside.reports.ad_hoc import run_sql
from courtside.schema import BOX_V2, BOX_V3, LINES, MEASURES
from courtside.sources.scratch import materialize
from courtside.sources.tables import read_table
from tests import tidy_league
from tests.support import (
    query_duckdb,
    get_executed_plan,
    make_dataframe,
    collect_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def tidy_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("tidy"), tidy_league.league())


def test_top_scoring_breaks_ties_by_earlier_stat_line(spark, tidy_folder):
    top_scorers = collect_rows(
        queries.top_scoring(spark, tidy_folder, limit=3),
        "place",
        "player",
        "team",
        "points",
    )
    assert top_scorers == [
        (1, "Ira Vance", "OWL", 31),
        (2, "Jo Abara", "OWL", 31),
        (3, "Kit Moss", "ELK", 18),
    ]


def test_team_averages_are_per_stat_line_and_field_goal_pct_is_null_without_attempts(
    spark, tidy_folder
):
    summary = collect_rows(
        queries.team_summary(spark, tidy_folder),
        "team",
        "average_points",
        "field_goal_pct",
    )
    assert summary == [("OWL", 23.67, None), ("ELK", 18.0, None)]


def test_injury_report_includes_injuries_that_were_later_cleared(spark, tidy_folder):
    injuries = collect_rows(
        queries.injury_report(spark, tidy_folder), "player", "status", "expected_return"
    )
    assert injuries == [
        ("Jo Abara", "Doubtful", "TBD"),
        ("Kit Moss", "Out", "2024-01-09"),
    ]


def test_away_team_wins_tied_game(spark, tidy_folder):
    assert collect_rows(queries.game_results(spark, tidy_folder)) == [
        (date(2024, 1, 2), "OWL", 85, "ELK", 85, "OWL"),
        (date(2024, 1, 4), "ELK", 80, "OWL", 90, "OWL"),
    ]


def test_run_sql_accepts_named_parameters(spark, tidy_folder):
    sql = "SELECT sum(points) AS points FROM player_game_stats JOIN players USING (player_id) WHERE last_name = :name"
    assert collect_rows(run_sql(spark, tidy_folder, sql, name="Vance")) == [(40,)]


@pytest.mark.parametrize(
    ("report", "order"),
    [
        (
            queries.team_summary,
            lambda row: (
                row.average_points is None,
                -(row.average_points or 0),
                row.team_id,
            ),
        ),
        (
            queries.player_consistency,
            lambda row: (
                row.average_points is None,
                -(row.average_points or 0),
                row.player,
            ),
        ),
        (queries.injury_report, lambda row: -(row.report_date or date.min).toordinal()),
        (queries.game_results, lambda row: row.game_date or date.min),
        (queries.advanced_leaders, lambda row: row.place),
        (queries.offensive_leaders, lambda row: row.place),
    ],
    ids=lambda function: function.__name__,
)
def test_reports_are_sorted(spark, many_slices, awkward_folder, report, order):
    rows = report(spark, awkward_folder).collect()
    assert rows == sorted(rows, key=order)


def test_roster_is_sorted_by_name_column_not_in_output(
    spark, many_slices, awkward_folder
):
    sql = """SELECT player_id FROM players JOIN teams USING (team_id)
              ORDER BY abbreviation NULLS FIRST, last_name NULLS FIRST, player_id"""
    assert collect_rows(
        queries.roster(spark, awkward_folder), "player_id"
    ) == collect_rows(query_duckdb(awkward_folder, sql))


def test_statistics_match_pandas(spark, many_slices, awkward_folder):
    lines = read_table(spark, awkward_folder, LINES).select(*MEASURES)
    pandas_df = lines.toPandas().astype(float)
    for compute_stats, expected in (
        (statistics.describe, pandas_df.describe()),
        (statistics.correlation_matrix, pandas_df.corr()),
    ):
        result = compute_stats(lines, MEASURES, places=None).toPandas()
        pd.testing.assert_frame_equal(
            result.set_index(result.columns[0]), expected, check_names=False
        )


def test_undefined_statistics_are_null(spark):
    lines = make_dataframe(
        spark,
        LINES,
        [{"points": 7, "rebounds": 1, "assists": 3}, {"points": 7, "assists": 4}],
    )
    summary = {
        row.statistic: row for row in statistics.describe(lines, MEASURES).collect()
    }
    assert (
        summary["count"].turnovers,
        summary["mean"].turnovers,
        summary["std"].rebounds,
    ) == (0, None, None)
    matrix = statistics.correlation_matrix(lines, MEASURES).collect()
    non_null_pairs = [
        (row.measure, other)
        for row in matrix
        for other in MEASURES
        if row[other] is not None
    ]
    assert non_null_pairs == [("assists", "assists")]


def test_top_point_lines_avoids_shuffle_and_scans_only_four_columns(
    spark, small_folder
):
    plan = get_executed_plan(queries.top_point_lines(spark, small_folder))
    assert "TakeOrderedAndProject" in plan
    assert "Exchange" not in plan
    assert (
        "struct<stat_id:bigint,game_id:bigint,player_id:bigint,points:bigint>" in plan
    )


def test_top_scoring_scans_each_table_once(spark, small_folder):
    assert (
        get_executed_plan(queries.top_scoring(spark, small_folder)).count("FileScan")
        == 4
    )


def test_stat_summary_rounding_is_optional(spark, tidy_folder):
    std_devs = [
        queries.stat_summary(spark, tidy_folder, decimals).collect()[2].points
        for decimals in (2, None)
    ]
    assert std_devs == [10.75, pytest.approx((346.75 / 3) ** 0.5, rel=1e-12)]


def test_season_means_scan_each_box_table_once_and_accept_any_finite_value(
    spark, tmp_path, monkeypatch
):
    feeds, plans = tidy_league.feeds(), []
    feeds[BOX_V3][1] |= {"pie": 1e13, "usage_percentage": -1e300}

    def spy_on_number_rows(means, *args):
        plans.append(get_executed_plan(means))
        return number_rows(means, *args)

    monkeypatch.setattr("courtside.ingest.season.number_rows", spy_on_number_rows)
    means = ingest_advanced_metrics(spark, write_tables(tmp_path, feeds)).where(
        "player_id = 10"
    )
    assert collect_rows(
        means, "player_efficiency_rating", "usage_rate", "offensive_rating"
    ) == [(5e12 + 0.5, -5e299, 1.0)]
    # The third scan reads the games with their selected box score layouts.
    assert plans[0].count("FileScan") == 3


@pytest.mark.parametrize("other_game", ["none", "alone", "with a stranger"])
def test_top_pairs_avoids_join_explosion_for_large_lineup_of_tied_players(
    spark, other_game, monkeypatch
):
    """A lineup of 20,000 players has 200 million possible pairs, which must not be generated."""
    lineups = {"all": dict.fromkeys(range(20_000), 1.0)}
    for player in range(20_000 if other_game != "none" else 0):
        lineups[str(player)] = {player: 1.0} | (
            {-1 - player: 0.0} if other_game == "with a stranger" else {}
        )
    base_row = {"feed": "traditional", "team_id": 1, "minutes_text": "9"}
    rows = [{"api_game_id": game, "feed": "advanced"} for game in lineups] + [
        base_row
        | {
            "api_game_id": game,
            "row_ordinal": player,
            "person_id": player,
            "points": points,
        }
        for game, lineup in lineups.items()
        for player, points in lineup.items()
    ]
    large_game_candidate_counts = []
    original_pairs = teammates._pairs

    def spy_on_pairs(candidates, entries):
        large_game_candidate_counts.append(
            candidates.where("api_game_id = 'all'").count()
        )
        assert large_game_candidate_counts[-1] <= 4
        return original_pairs(candidates, entries)

    monkeypatch.setattr(teammates, "_pairs", spy_on_pairs)
    box_scores = union_layouts(
        materialize(make_dataframe(spark, BOX_V3, rows)),
        make_dataframe(spark, BOX_V2, []),
    )
    assert sorted(collect_rows(teammates.find_top_pairs(box_scores))) == [
        (1, rank, 0, rank, 1, 2) for rank in range(1, 6)
    ]
    assert large_game_candidate_counts
