"""Test the stored results and idempotency of incremental appends, upserts and refreshes."""

import pytest
from pyspark.sql import functions as F

from courtside.catalog import load_equivalent_sql
from courtside.plans import incremental
from courtside.plans.loading import reset_league
from courtside.schema import CSV_RECORDS, GAMES, LINES, PLAYERS, TEAMS
from courtside.sources.store import Store
from courtside.sources.tables import read_tables
from tests.support import (
    query_duckdb,
    assert_same_rows,
    make_dataframe,
    collect_rows,
    stopped_before_writing,
)
from tests.tidy_league import make_delivery_records, league, line


def test_append_enforces_constraints_across_existing_and_new_rows(spark, tmp_path):
    tables, store = league(), Store(spark, tmp_path)
    reset_league(store)

    def append(table, rows):
        return incremental.append_rows(table, make_dataframe(spark, table, rows), store)

    with pytest.raises(ValueError, match="foreign_key"):
        append(PLAYERS, tables[PLAYERS])
    assert (
        append(TEAMS, tables[TEAMS]),
        append(PLAYERS, tables[PLAYERS]),
        append(PLAYERS, []),
    ) == (2, 3, 0)
    with pytest.raises(ValueError, match="unique"):
        append(TEAMS, [tables[TEAMS][0] | {"team_id": 3}])
    assert (
        store.version,
        store.read(TEAMS.name).count(),
        store.read(PLAYERS.name).count(),
    ) == (3, 2, 3)


def test_appends_only_valid_new_games_and_preserves_existing_files(spark, tmp_path):
    tables, store = league(), Store(spark, tmp_path)
    existing_game = tables[GAMES][0]
    # The invalid records are synthetic.
    overrides = [
        {},
        {"game_id": 7, "home_score": "n/a"},
        *[{"game_id": 7}] * 2,
        {"game_id": 8, "home_team_id": 9},
    ]
    records_df = make_dataframe(
        spark,
        CSV_RECORDS,
        make_delivery_records(
            1, {GAMES: [existing_game | override for override in overrides]}
        ),
    )
    teams_df = make_dataframe(spark, TEAMS, tables[TEAMS])
    incremental.initialize_games(make_dataframe(spark, GAMES, tables[GAMES]), store)
    existing_files = set(store.read(GAMES.name).inputFiles())

    assert incremental.append_delivered_games(records_df, teams_df, store) == 1
    rejection_reasons = dict(
        collect_rows(store.read(incremental.REJECTED_GAMES), "record_no", "reason")
    )
    assert rejection_reasons == {
        1: "primary_key",
        2: "type",
        4: "primary_key",
        5: "foreign_key",
    }
    assert incremental.append_delivered_games(records_df, teams_df, store) == 0
    assert incremental.append_delivered_games(records_df.limit(0), teams_df, store) == 0
    assert dict(collect_rows(store.read(GAMES.name), "game_id", "delivery_id")) == {
        100: None,
        101: None,
        7: 1,
    }
    assert existing_files < set(store.read(GAMES.name).inputFiles())


def test_upsert_is_atomic_and_idempotent(spark, tmp_path):
    existing_lines = league()[LINES]
    store = Store(spark, tmp_path)
    older_records = make_delivery_records(
        1, {LINES: [line(8, 100, 20, 50), line(9, 102, 20, 5)]}
    )
    newer_records = make_delivery_records(
        2,
        {
            LINES: [
                existing_lines[0],
                line(7, 100, 20, 19),
                line(6, 101, 11, 1, assists=1.5),
            ]
        },
    )
    records_df = make_dataframe(spark, CSV_RECORDS, newer_records + older_records)
    incremental.initialize_lines(make_dataframe(spark, LINES, existing_lines), store)

    with stopped_before_writing(incremental.MERGED_LINES.name):
        incremental.upsert_delivered_lines(records_df, store)
    assert sorted(
        collect_rows(incremental.MERGED_LINES.read(Store(spark, tmp_path)), "stat_id")
    ) == [(1,), (2,), (3,), (4,)]

    first_run_df = incremental.upsert_delivered_lines(records_df, store)
    actions = dict(collect_rows(first_run_df, "stat_id", "action"))
    assert actions == {
        1: "unchanged",
        3: "kept",
        4: "kept",
        7: "updated",
        9: "inserted",
    }
    assert collect_rows(
        store.read(incremental.INVALID_LINES), "delivery_id", "record_no", "reason"
    ) == [(2, 3, "type")]
    second_run_df = incremental.upsert_delivered_lines(records_df, store)
    assert sorted(collect_rows(second_run_df, *LINES.columns)) == sorted(
        collect_rows(first_run_df, *LINES.columns)
    )
    assert set(collect_rows(second_run_df, "action")) == {("kept",), ("unchanged",)}


def test_late_arriving_roster_splits_scd2_version(spark, tmp_path):
    player, other_player = league()[PLAYERS][:2]
    rosters = {1: [player, other_player], 2: [player | {"team_id": 2}], 3: [player]}

    def apply_deliveries(*delivery_ids):
        records = [
            record
            for delivery_id in delivery_ids
            for record in make_delivery_records(
                delivery_id, {PLAYERS: rosters[delivery_id]}
            )
        ]
        history_df = incremental.update_roster_history(
            make_dataframe(spark, CSV_RECORDS, records), Store(spark, tmp_path)
        )
        return sorted(collect_rows(history_df))

    unchanged_row = (11, 1, 1, "C", 1, None, 1)
    assert apply_deliveries(1, 3) == [(10, 1, 1, "G", 1, None, 2), unchanged_row]
    expected_history = [
        (10, 1, 1, "G", 1, 2, 1),
        (10, 2, 2, "G", 2, 3, 1),
        (10, 3, 1, "G", 3, None, 1),
        unchanged_row,
    ]
    assert apply_deliveries(2) == expected_history
    assert apply_deliveries(1, 2) == expected_history


def test_incremental_refresh_requires_only_lines_from_new_seasons(
    spark, small_folder, tmp_path
):
    lines_df, games_df, players_df, teams_df = read_tables(
        spark, small_folder, LINES, GAMES, PLAYERS, TEAMS
    )
    store = Store(spark, tmp_path)
    early_games_df = games_df.filter(F.col("season") < "2021")
    incremental.refresh_summary(lines_df, early_games_df, players_df, teams_df, store)
    summary_df = incremental.refresh_summary(
        lines_df.join(early_games_df, "game_id", "left_anti"),
        games_df,
        players_df,
        teams_df,
        store,
    )
    assert_same_rows(
        collect_rows(summary_df),
        collect_rows(
            query_duckdb(small_folder, load_equivalent_sql()["refresh_team_summary"])
        ),
    )

    version = store.version
    incremental.add_season_to_summary("2019-20", lines_df, players_df, teams_df, store)
    assert store.version == version
    with pytest.raises(ValueError, match="too late"):
        incremental.add_season_to_summary(
            "2001-02", lines_df, players_df, teams_df, store
        )
