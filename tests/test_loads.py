"""Tests for the store contents after loads and imports, including rejected, interrupted and repeated runs."""

import json

import pytest

from courtside.ingest.box_scores import union_layouts
from courtside.plans import backfill, csv_loads, queries
from courtside.plans.audit import AUDIT_VIOLATIONS
from courtside.plans.loading import LOAD_REPORT, QUARANTINE, VIOLATIONS, reset_league
from courtside.quality.rules import violations
from courtside.reports.queries import top_scoring
from courtside.schema import (
    BOX_V2,
    BOX_V3,
    CSV_RECORDS,
    GAME_LOG,
    GAMES,
    INJURIES,
    LEAGUE_TABLES,
    LINES,
    PLAYERS,
    SEASON_METRICS,
    TEAM_DIRECTORY,
    TEAMS,
)
from courtside.sources.store import Store
from courtside.sources.tables import read_delivery, read_league, read_table, read_tables
from tests import tidy_league
from tests.support import (
    make_dataframe,
    collect_rows,
    stopped_before_writing,
    write_parquet_file,
    write_tables,
)
from tests.tidy_league import write_csv_folder


def collect_league_tables(league):
    return {
        table: league[table.name].orderBy(table.primary_key).toArrow().to_pylist()
        for table in LEAGUE_TABLES
    }


def test_reset_league_creates_empty_tables_with_expected_schemas(spark, tmp_path):
    reset_league(Store(spark, tmp_path))
    league = read_league(spark, tmp_path)
    for table in LEAGUE_TABLES:
        assert (league[table.name].count(), dict(league[table.name].dtypes)) == (
            0,
            table.types,
        )


def test_csv_folder_load_is_atomic(spark, tmp_path):
    destination = str(tmp_path / "store")
    tables = tidy_league.league() | {SEASON_METRICS: []}
    report = queries.csv_folder_load(
        spark, write_csv_folder(tmp_path / "good", tables), destination
    )
    assert dict(collect_rows(report, "table_name", "rows_loaded")) == {
        table.name: len(tables[table]) for table in tables
    }
    assert collect_league_tables(read_league(spark, destination)) == tables
    assert top_scoring(spark, destination).first().player == "Ira Vance"

    # Inject one violation per validation rule.
    invalid_tables = tidy_league.league()
    invalid_tables[TEAMS][0]["conference"] = "North"
    invalid_tables[PLAYERS][0]["weight_lbs"] = "heavy"
    invalid_tables[PLAYERS][1]["position"] = None
    invalid_tables[GAMES][0]["away_team_id"] = 1
    invalid_tables[LINES][3]["player_id"] = 11
    invalid_tables[INJURIES][1]["injury_id"] = 1
    invalid_tables[SEASON_METRICS][0]["player_id"] = 99
    report = queries.csv_folder_load(
        spark, write_csv_folder(tmp_path / "bad", invalid_tables), destination
    )

    assert set(collect_rows(report, "published", "rows_loaded")) == {(False, 0)}
    assert sorted(
        collect_rows(
            Store(spark, destination).read(VIOLATIONS), "rule", "table_name", "row_id"
        )
    ) == [
        ("allowed_value", "teams", 1),
        ("distinct_teams", "games", 100),
        ("foreign_key", "advanced_player_metrics", 1),
        ("primary_key", "injuries", 1),
        ("primary_key", "injuries", 1),
        ("required", "players", 11),
        ("type", "players", 10),
        ("unique", "player_game_stats", 3),
        ("unique", "player_game_stats", 4),
    ]
    assert collect_league_tables(read_league(spark, destination)) == tables


def test_delivery_rebuilds_are_isolated_and_idempotent_after_interruption(
    spark, tmp_path
):
    tables = tidy_league.league()
    without_teams = tables | {TEAMS: []}
    records = make_dataframe(
        spark,
        CSV_RECORDS,
        tidy_league.make_delivery_records(1, tables)
        + tidy_league.make_delivery_records(2, without_teams),
    )
    with stopped_before_writing(LOAD_REPORT):
        csv_loads.rebuild_deliveries(records, Store(spark, tmp_path))
    assert Store(spark, tmp_path).version == 0

    for _ in range(2):
        store = Store(spark, tmp_path)
        csv_loads.rebuild_deliveries(records, store)
        assert collect_league_tables(read_delivery(store, 1)) == tables
    assert not any(collect_league_tables(read_delivery(store, 2)).values())
    assert set(collect_rows(store.read(VIOLATIONS), "delivery_id", "rule")) == {
        (2, "foreign_key")
    }
    with pytest.raises(ValueError, match="per delivery"):
        top_scoring(spark, tmp_path)


def test_every_delivered_record_is_loaded_as_valid_or_quarantined(
    spark, awkward_folder, tmp_path
):
    queries.csv_load_quarantine(spark, awkward_folder, tmp_path)
    store = Store(spark, tmp_path)
    league = {table.name: store.read(table.name) for table in LEAGUE_TABLES}
    (records,) = read_tables(spark, awkward_folder, CSV_RECORDS)
    delivered = records.filter("record_no > 0 AND file_name LIKE '%.csv'").drop(
        "landed_at"
    )
    quarantined = store.read(QUARANTINE).select(*delivered.columns)

    assert violations(league, csv_loads.DELIVERY_KEY).isEmpty()
    assert quarantined.exceptAll(delivered).isEmpty()
    assert (
        quarantined.count() + sum(df.count() for df in league.values())
        == delivered.count()
    )


def test_import_respects_options_and_preserves_existing_data_when_rejected(
    spark, tmp_path
):
    source = write_tables(tmp_path / "feeds", tidy_league.feeds())
    destination = str(tmp_path / "store")

    def import_and_count_rows(**options):
        report = queries.import_season(spark, source, destination, **options)
        counts = dict(collect_rows(report, "table_name", "rows_loaded"))
        return [counts[table.name] for table in LEAGUE_TABLES]

    def get_first_player():
        return collect_league_tables(read_league(spark, destination))[PLAYERS][0]

    assert import_and_count_rows(max_games=1, injuries=False, profiles=False) == [
        2,
        2,
        1,
        2,
        0,
        2,
    ]
    assert (get_first_player()["position"], get_first_player()["height_inches"]) == (
        "G",
        None,
    )
    assert import_and_count_rows() == [2, 3, 2, 4, 3, 3]
    assert import_and_count_rows(season="1999-00") == [0] * 6
    assert (get_first_player()["position"], get_first_player()["height_inches"]) == (
        "Guard",
        74,
    )


def test_report_reads_csv_files_directly(spark, tmp_path):
    folder = write_csv_folder(tmp_path / "league", tidy_league.league())
    assert collect_rows(
        top_scoring(spark, folder, limit=1), "player", "team", "points"
    ) == [("Ira Vance", "OWL", 31)]


def test_read_table_supports_json_and_csv_feeds(spark, tmp_path):
    feeds = tidy_league.feeds()
    folder = write_csv_folder(
        tmp_path / "feeds", {table: feeds[table] for table in (GAME_LOG, INJURIES)}
    )
    (tmp_path / "feeds" / "team_directory.json").write_text(
        "\n".join(map(json.dumps, feeds[TEAM_DIRECTORY]))
    )

    for table in (GAME_LOG, INJURIES, TEAM_DIRECTORY):
        assert read_table(spark, folder, table).toArrow().to_pylist() == feeds[table]
    with pytest.raises(FileNotFoundError, match="box_v3"):
        read_table(spark, folder, BOX_V3)


def test_initial_import_assigns_default_conferences_and_divisions(spark, tmp_path):
    directory = [
        dict(zip(TEAM_DIRECTORY.columns, team))
        for team in [(1, "TOR", "One"), (2, "UTA", "Two")]
    ]
    feeds = tidy_league.feeds() | {TEAM_DIRECTORY: directory, BOX_V2: []}
    for table in (TEAM_DIRECTORY, GAME_LOG, BOX_V3, BOX_V2):
        write_parquet_file(tmp_path / f"{table.name}.parquet", table, feeds[table])
    queries.import_season(
        spark, str(tmp_path), tmp_path / "store", injuries=False, profiles=False
    )
    teams = Store(spark, tmp_path / "store").read(TEAMS.name)
    assert sorted(collect_rows(teams, "conference", "division")) == [
        ("East", "Atlantic"),
        ("West", "Northwest"),
    ]


def test_import_with_quarantine_prefers_corrections_and_records_rejection_reasons(
    spark, tmp_path
):
    feeds = tidy_league.feeds()
    feeds[BOX_V3] += [
        tidy_league.box_row("00100", "traditional", 9, 10, points=33.0),
        tidy_league.box_row("00101", "traditional", 9, 70),
    ]
    feeds[INJURIES] += [feeds[INJURIES][0]] * 2 + [
        feeds[INJURIES][2] | {"status": "Out"}
    ]
    reports = queries.import_season_reports(
        spark, write_tables(tmp_path / "feeds", feeds), tmp_path / "store"
    )
    store = Store(spark, tmp_path / "store")

    rejected = [
        (*row[:3], json.loads(row.row)["player_id"])
        for row in store.read(QUARANTINE).collect()
    ]
    assert sorted(rejected) == [
        ("injuries", "primary_key", 1, 11),
        ("injuries", "primary_key", 1, 11),
        ("injuries", "primary_key", 2, 20),
        ("player_game_stats", "foreign_key", 1, 70),
        ("player_game_stats", "unique", 1, 10),
        ("players", "foreign_key", 1, 70),
    ]
    assert violations(read_league(spark, store.root)).isEmpty()
    assert collect_rows(
        reports.filter("report = 'top_scoring' AND row_no = 1"), "points"
    ) == [(33,)]
    assert ("injuries", 6, 4, 2) in collect_rows(store.read(LOAD_REPORT))


def test_backfill_interrupted_mid_season_resumes_without_data_loss_or_duplicates(
    spark, awkward_folder, tmp_path
):
    game_log, box_v3, box_v2 = read_tables(
        spark, awkward_folder, GAME_LOG, BOX_V3, BOX_V2
    )

    def run_backfill(root, **options):
        return backfill.backfill(
            game_log, union_layouts(box_v3, box_v2), Store(spark, root), **options
        )

    def collect_summary(root):
        return sorted(
            collect_rows(backfill.summarize_backfilled_seasons(Store(spark, root)))
        )

    interrupted_root = tmp_path / "stopped"
    baseline_root = tmp_path / "unbroken"
    assert run_backfill(baseline_root) == ["2023-24", "2024-25"]
    assert run_backfill(interrupted_root, max_seasons=1) == ["2023-24"]
    first_season_files = set(
        Store(spark, interrupted_root).read(backfill.SEASON_LINES).inputFiles()
    )
    with stopped_before_writing(backfill.SEASON_LINES):
        run_backfill(interrupted_root)
    assert collect_summary(interrupted_root) == collect_summary(baseline_root)[:1]

    assert (run_backfill(interrupted_root), run_backfill(interrupted_root)) == (
        ["2024-25"],
        [],
    )
    assert collect_summary(interrupted_root) == collect_summary(baseline_root)
    assert first_season_files < set(
        Store(spark, interrupted_root).read(backfill.SEASON_LINES).inputFiles()
    )


def test_integrity_audit_stores_each_violation(spark, tmp_path):
    tables = tidy_league.league()
    tables[GAMES][0] |= {"home_team_id": 8, "away_team_id": 9}
    scorecard = queries.integrity_audit(
        spark, write_tables(tmp_path / "league", tables), tmp_path / "store"
    )
    assert (scorecard.count(), collect_rows(scorecard.filter("bad_rows > 0"))) == (
        23,
        [("games", "foreign_key", 2, 1)],
    )
    assert collect_rows(Store(spark, tmp_path / "store").read(AUDIT_VIOLATIONS)) == [
        ("games", "foreign_key", 100)
    ]
