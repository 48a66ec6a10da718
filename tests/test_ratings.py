"""Tests for the shuffle volume of the rating models."""

from pyspark.sql import functions as F

from courtside.ingest.box_scores import union_layouts
from courtside.models.ratings import estimate_player_impact
from courtside.schema import BOX_V2, BOX_V3, GAME_LOG
from tests.support import make_dataframe, recorded_exchanges


def test_player_impact_iteration_shuffles_sums_per_team_not_per_stat_line(
    spark, many_slices, monkeypatch
):
    monkeypatch.setattr("courtside.operators.linear_systems._ENTRIES_PER_PARTITION", 50)
    num_games, roster_size = 20, 10
    game_log_rows = [
        {
            "api_game_id": str(game),
            "team_id": team,
            "matchup": matchup,
            "pts": 100.0 + team,
        }
        for game in range(num_games)
        for team, matchup in ((1, "A vs. B"), (2, "B @ A"))
    ]
    lines = [
        log_row
        | {
            "feed": "traditional",
            "player_id": player,
            "row_ordinal": player,
            "min_text": "12:00",
        }
        for log_row in game_log_rows
        for player in range(
            log_row["team_id"] * roster_size, (log_row["team_id"] + 1) * roster_size
        )
    ]
    box_scores = union_layouts(
        make_dataframe(spark, BOX_V3, []), make_dataframe(spark, BOX_V2, lines)
    )
    with recorded_exchanges() as exchanges:
        ratings = estimate_player_impact(
            make_dataframe(spark, GAME_LOG, game_log_rows), box_scores
        )
    expected_effect = num_games / (2 * roster_size * num_games + 20)
    assert (
        ratings.filter(
            F.abs(F.abs(ratings.rating - 100) - expected_effect) < 1e-6
        ).count()
        == 2 * roster_size
    )
    # Only exchanges from the setup phase have a count column.
    iteration_exchanges = [
        exchange for exchange in exchanges if "count" not in exchange.columns
    ]
    assert (
        max(
            exchange.rows
            for exchange in iteration_exchanges
            if {"value", "sum"} & set(exchange.columns)
        )
        <= 2 * num_games
    )
