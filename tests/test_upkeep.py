"""Tests for league cleanup, season merges and reads from clustered layouts. All data errors are synthetic."""

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from courtside.plans import incremental, lookups, queries
from courtside.plans.layouts import write_layouts
from courtside.plans.loading import QUARANTINE, VIOLATIONS, write_league
from courtside.plans.season_merge import MERGE_LOG, merge_league, read_merge_results
from courtside.quality.rules import violations
from courtside.reports.queries import top_point_lines, top_scoring
from courtside.schema import (
    BOX_V2,
    CSV_RECORDS,
    GAMES,
    INJURIES,
    LINES,
    PLAYERS,
    SEASON_METRICS,
    TEAMS,
)
from courtside.sources.store import Store
from courtside.sources.tables import read_league, read_tables, read_stored_league
from tests.support import (
    assert_same_rows,
    make_dataframe,
    count_file_scans,
    recorded_exchanges,
    recorded_passes,
    collect_rows,
    count_scanned_rows,
    settings,
    stopped_before_writing,
    write_tables,
)
from tests.tidy_league import make_delivery_records, feeds, league, line


def make_dataframes(spark, tables):
    return {
        table.name: make_dataframe(spark, table, rows) for table, rows in tables.items()
    }


def make_store(spark, folder):
    store = Store(spark, folder)
    with store.publishing() as txn:
        write_league(txn, make_dataframes(spark, league()))
    return store


def test_cleanup_assigns_each_row_its_first_applicable_outcome(spark, tmp_path):
    tables = league()
    tables[TEAMS] += [
        tables[TEAMS][0] | {"team_id": 3},
        tables[TEAMS][1] | {"team_id": 0, "conference": "west"},
    ]
    tables[PLAYERS] += [tables[PLAYERS][0] | {"player_id": 30, "team_id": 3}]
    tables[GAMES] += [tables[GAMES][0] | {"game_id": 102, "away_team_id": 1}]
    tables[LINES] += [
        *[line(5, 100, 10, 33)] * 3,
        line(6, 100, 30, 1),
        line(7, 100, 20, None),
    ]
    first_injury, second_injury, _ = tables[INJURIES]
    tables[INJURIES] += [
        first_injury,
        first_injury | {"description": ""},
        second_injury | {"status": "Fit"},
    ]
    tables[INJURIES] += [first_injury | {"injury_id": None}] * 2
    outcomes_df = queries.league_cleanup(
        spark, write_tables(tmp_path / "league", tables), tmp_path / "store"
    )

    outcome_rows = collect_rows(outcomes_df)
    assert sum(row[3] for row in outcome_rows) == sum(map(len, tables.values()))
    assert_same_rows(
        [row for row in outcome_rows if row[2] != "published"],
        [
            ("teams", 0, "allowed_value", 1),
            ("teams", 3, "unique", 1),
            ("players", 30, "foreign_key", 1),
            ("games", 102, "distinct_teams", 1),
            ("player_game_stats", 1, "unique", 1),
            ("player_game_stats", 5, "copy", 2),
            ("player_game_stats", 6, "foreign_key", 1),
            ("player_game_stats", 7, "required", 1),
            ("injuries", None, "required", 2),
            ("injuries", 1, "copy", 1),
            ("injuries", 1, "primary_key", 2),
            ("injuries", 2, "allowed_value", 1),
        ],
    )
    quarantine_df = Store(spark, tmp_path / "store").read(QUARANTINE)
    assert json.loads(quarantine_df.filter("row_id = 7").first().row) == line(
        7, 100, 20, None
    )
    assert collect_rows(top_scoring(spark, tmp_path / "store"), "points") == [
        (33,),
        (31,),
        (18,),
        (9,),
    ]


def test_season_merge_preserves_existing_ids_and_assigns_new_ids_sequentially(
    spark, tmp_path
):
    stored = league()
    stored[GAMES] = [
        stored[GAMES][0],
        stored[GAMES][0] | {"game_id": 50, "season": "2022-23"},
    ]
    stored[LINES] = [line(7, 100, 20, 2), line(40, 50, 10, 5)]
    source = write_tables(tmp_path / "source", stored | feeds())
    merged = queries.merge_imported_season(spark, source, tmp_path / "store").toArrow()

    def get_merged_rows(table, *columns):
        return sorted(
            row[1:]
            for row in collect_rows(merged, "table_name", "row_id", *columns)
            if row[0] == table.name
        )

    assert get_merged_rows(
        LINES, "imported_id", "action", "game_id", "player_id", "points"
    ) == [
        (7, 2, "updated", 100, 20, 18),
        (40, None, "kept", 50, 10, 5),
        (41, 1, "inserted", 100, 10, 31),
        (42, 3, "inserted", 101, 11, 31),
        (43, 4, "inserted", 101, 10, 9),
    ]
    assert get_merged_rows(GAMES, "action") == [
        (50, "kept"),
        (100, "updated"),
        (101, "inserted"),
    ]
    assert get_merged_rows(SEASON_METRICS, "player_id", "action") == [
        (1, 10, "updated"),
        (2, 20, "updated"),
        (3, 11, "inserted"),
    ]
    assert get_merged_rows(TEAMS, "imported_id", "action", "team_id") == [
        (1, 1, "unchanged", 1),
        (2, 2, "unchanged", 2),
    ]
    assert collect_rows(top_scoring(spark, tmp_path / "store"), "points") == [
        (31,),
        (31,),
        (18,),
        (9,),
        (5,),
    ]


def test_merge_is_atomic_and_idempotent(spark, tmp_path):
    store = make_store(spark, tmp_path)
    imported = league() | {LINES: [line(1, 101, 20, 44)]}
    conflicting = imported | {TEAMS: [imported[TEAMS][0] | {"team_id": 3}]}

    def read_state():
        rows = collect_rows(
            read_merge_results(Store(spark, tmp_path)), "action", "points"
        )
        return {action for action, _ in rows}, sorted(
            points for _, points in rows if points
        )

    assert not merge_league(make_dataframes(spark, conflicting), store)
    assert sorted(collect_rows(store.read(VIOLATIONS), "rule", "row_id")) == [
        ("unique", 1),
        ("unique", 3),
    ]
    with stopped_before_writing(MERGE_LOG):
        merge_league(make_dataframes(spark, imported), store)
    assert read_state() == ({"kept"}, [9, 18, 31, 31])
    assert merge_league(make_dataframes(spark, imported), store) and merge_league(
        make_dataframes(spark, imported), store
    )
    assert read_state() == ({"kept", "unchanged"}, [9, 18, 31, 31, 44])


def test_reports_reflect_upserted_correction_and_ignore_stale_layout(spark, tmp_path):
    store = make_store(spark, tmp_path / "store")
    write_layouts(read_stored_league(store), store)
    source = write_tables(
        tmp_path / "source",
        {CSV_RECORDS: make_delivery_records(1, {LINES: [line(9, 100, 20, 77)]})},
    )
    queries.upsert_stat_lines(spark, source, store.root)

    store = Store(spark, store.root)
    for report in (top_scoring, top_point_lines):
        assert collect_rows(report(spark, store.root), "points") == [
            (77,),
            (31,),
            (31,),
            (9,),
        ]
    with pytest.raises(LookupError, match="clustered_write"):
        lookups.get_lines_by_player(store, [20])
    incremental.append_rows(
        LINES, make_dataframe(spark, LINES, [line(10, 101, 20, 50)]), store
    )
    assert collect_rows(top_point_lines(spark, store.root), "points") == [
        (77,),
        (50,),
        (31,),
        (31,),
        (9,),
    ]


def test_reads_from_clustered_layouts_skip_most_rows(
    spark, many_slices, medium_folder, tmp_path
):
    queries.clustered_write(spark, medium_folder, tmp_path)
    store = Store(spark, tmp_path)
    tables = read_league(spark, medium_folder)
    player_id, team_id = (
        tables[PLAYERS.name].agg(F.max("player_id"), F.max("team_id")).first()
    )
    date_range = date(2021, 1, 1), date(2021, 1, 9)
    reads = [
        (LINES, lookups.get_lines_by_player(store, [player_id, -1])),
        (LINES, top_point_lines(spark, tmp_path)),
        (PLAYERS, lookups.get_players_by_team(store, [team_id])),
        (GAMES, lookups.get_games_between(store, *date_range)),
        (INJURIES, lookups.get_injuries_by_status(store, "Doubtful", *date_range)),
        (SEASON_METRICS, lookups.get_top_rated_seasons(store, 3)),
    ]
    for table, df in reads:
        assert 0 < count_scanned_rows(df) < tables[table.name].count() / 3
    assert collect_rows(top_point_lines(spark, tmp_path)) == collect_rows(
        top_point_lines(spark, medium_folder)
    )


def make_league_with_games(game_ids):
    """Return the sample league with its games and stat lines replaced by one of each per game ID."""
    tables = league()
    game = tables[GAMES][0]
    first_line = tables[LINES][0]
    tables[GAMES] = [game | {"game_id": n} for n in game_ids]
    tables[LINES] = [first_line | {"stat_id": n, "game_id": n} for n in game_ids]
    return tables


@pytest.mark.parametrize("broadcast_limit", ["3k", "10m"])
def test_cleanup_shuffles_full_rows_only_for_suspect_lines_and_broadcasts_no_parent_tables(
    spark, tmp_path, broadcast_limit
):
    tables = make_league_with_games(range(3000))
    tables[LINES] += [
        tables[LINES][0],
        tables[LINES][0] | {"stat_id": -1, "game_id": -1},
    ]
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ), recorded_exchanges() as exchanges:
        outcomes_df = queries.league_cleanup(spark, write_tables(tmp_path, tables))
    counts_df = (
        outcomes_df.filter(outcomes_df.table_name == LINES.name)
        .groupBy("outcome")
        .sum("row_count")
    )
    assert dict(collect_rows(counts_df)) == {
        "published": 3000,
        "copy": 1,
        "foreign_key": 1,
    }
    assert (
        max(
            exchange.rows
            for exchange in exchanges
            if exchange.is_broadcast or "points" in exchange.columns
        )
        <= 3
    )


def test_merging_new_games_does_not_shuffle_full_rows_of_stored_lines(spark, tmp_path):
    store = Store(spark, tmp_path / "store")
    with store.publishing() as txn:
        write_league(txn, make_dataframes(spark, make_league_with_games(range(6000))))
    imported = read_league(
        spark,
        write_tables(tmp_path / "season", make_league_with_games(range(6000, 9000))),
    )
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "3k"}
    ), recorded_exchanges() as exchanges:
        assert merge_league(imported, store)
        read_merge_results(store).write.parquet(str(tmp_path / "rows"))
    lines_df = spark.read.parquet(str(tmp_path / "rows")).filter(
        F.col("table_name") == LINES.name
    )
    assert dict(collect_rows(lines_df.groupBy("action").count())) == {
        "kept": 6000,
        "inserted": 3000,
    }
    line_exchanges = [
        exchange for exchange in exchanges if "points" in exchange.columns
    ]
    assert not any("rebounds" in exchange.columns for exchange in line_exchanges)
    assert max(exchange.rows for exchange in line_exchanges) == sum(
        df.count() for df in imported.values()
    )


def test_merge_limits_source_scans(spark, tmp_path):
    source = write_tables(tmp_path, league() | feeds())
    with recorded_passes(spark) as scans:
        queries.merge_imported_season(spark, source)
    assert [
        count_file_scans(scans, df)
        for df in read_tables(spark, source, LINES, GAMES, BOX_V2)
    ] == [4, 3, 2]


def test_merged_lines_are_listed_in_one_scan_and_validated_without_full_row_scan(
    spark, tmp_path
):
    store = Store(spark, tmp_path)
    with store.publishing() as txn:
        write_league(txn, make_dataframes(spark, make_league_with_games(range(600))))
    assert merge_league(
        make_dataframes(spark, make_league_with_games(range(600, 900))), store
    )
    stored = read_stored_league(store)
    assert count_scanned_rows(read_merge_results(store)) == sum(
        df.count() for df in [*stored.values(), store.read(MERGE_LOG)]
    )
    assert count_scanned_rows(violations(stored, tables=[LINES])) == 0


def test_cleanup_resolves_unique_keys_with_duplicates_conflicts_and_null_ids(
    spark, tmp_path
):
    latest_duplicated = [line(1, 100, 10, 1), *[line(2, 100, 10, 2)] * 2]
    older_duplicated = [*[line(3, 100, 20, 3)] * 2, line(4, 100, 20, 4)]
    both_duplicated = [line(5, 101, 10, 5), line(6, 101, 10, 6)] * 2
    invalid_conflicts = [
        line(7, 101, 11, 7),
        line(8, 101, 11, 8),
        line(8, 101, 11, 9),
        line(None, 101, 11, 1),
    ]
    invalid_duplicate_id = [
        line(9, 101, 20, 1),
        line(9, None, 20, 1),
        line(10, 10, 100, 1),
    ]
    lines = [
        *latest_duplicated,
        *older_duplicated,
        *both_duplicated,
        *invalid_conflicts,
        *invalid_duplicate_id,
    ]
    outcomes_df = queries.league_cleanup(
        spark, write_tables(tmp_path, league() | {LINES: lines})
    )
    assert_same_rows(
        collect_rows(
            outcomes_df.filter(outcomes_df.table_name == LINES.name),
            "row_id",
            "outcome",
            "row_count",
        ),
        [
            *((row_id, "published", 1) for row_id in (2, 4, 6, 7, 9)),
            *((row_id, "unique", 1) for row_id in (1, 3, 5)),
            *((row_id, "copy", 1) for row_id in (2, 3, 5, 6)),
            (8, "primary_key", 2),
            (None, "required", 1),
            (9, "required", 1),
            (10, "foreign_key", 1),
        ],
    )


def test_key_checks_apply_per_table_and_scope_and_nulls_never_match(spark):
    def make_delivery(delivery_id, tables):
        dataframes = make_dataframes(spark, dict.fromkeys(league(), []) | tables)
        return {
            name: df.withColumn("delivery_id", F.lit(delivery_id).cast("bigint"))
            for name, df in dataframes.items()
        }

    tables = league()
    edge_case_lines = [
        line(10, 100, 10, 1),
        line(None, None, 10, 1),
        line(None, None, 10, 1),
        line(3, 10, 100, 1),
    ]
    first_delivery = make_delivery(
        1,
        tables
        | {PLAYERS: [*tables[PLAYERS], tables[PLAYERS][0]], LINES: edge_case_lines},
    )
    second_delivery = make_delivery(2, {LINES: [line(10, 100, 10, 1)]})
    null_id_delivery = make_delivery(
        None, {TEAMS: tables[TEAMS] * 2, GAMES: tables[GAMES][:1]}
    )
    combined = {
        name: df.union(second_delivery[name]).union(null_id_delivery[name])
        for name, df in first_delivery.items()
    }
    assert_same_rows(
        collect_rows(
            violations(combined, ["delivery_id"]),
            "delivery_id",
            "table_name",
            "row_id",
            "rule",
        ),
        [
            *[(1, PLAYERS.name, 10, "primary_key")] * 2,
            *[(1, LINES.name, None, "required"), (1, LINES.name, None, "primary_key")]
            * 2,
            (1, LINES.name, 3, "foreign_key"),
            (2, LINES.name, 10, "foreign_key"),
            (None, GAMES.name, 100, "foreign_key"),
        ],
    )
    assert violations(combined, ["delivery_id"], tables=[TEAMS]).isEmpty()
