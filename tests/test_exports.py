"""Test the output files of exports, archives and clustered writes by reading them without Spark."""

import csv
import json
import math
from collections import Counter
from datetime import datetime
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from courtside.cli import main
from courtside.plans import archive, exports, queries
from courtside.plans.layouts import LAYOUTS
from courtside.reports.queries import roster
from courtside.schema import GAME_LOG, GAMES, LINES
from courtside.sources.store import Store
from courtside.sources.tables import read_league
from tests import tidy_league
from tests.support import query_duckdb, make_dataframe, collect_rows, write_tables


def read_csv_files(folder):
    """Yield the records of each CSV file in a folder, header first."""
    for path in sorted(Path(folder).glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            yield list(csv.reader(file))


def test_export_writes_headers_and_preserves_row_order(
    spark, many_slices, small_folder, tmp_path
):
    queries.analysis_export(spark, small_folder, tmp_path)
    files = list(read_csv_files(*Store(spark, tmp_path).folders("roster")))
    expected_df = roster(spark, small_folder)
    assert len(files) > 1
    assert all(header == expected_df.columns for header, *_ in files)
    assert [
        (int(record[0]),) for _, *records in files for record in records
    ] == collect_rows(expected_df, "player_id")


def test_export_overwrites_previous_output_and_writes_nulls_as_empty_fields(
    spark, tmp_path
):
    for df in (
        spark.range(9),
        spark.range(1).select("id", F.lit(None).cast("string").alias("note")),
    ):
        exports.export_csv({"result": df.coalesce(1)}, Store(spark, tmp_path))
    (folder,) = Store(spark, tmp_path).folders("result")
    assert [path.read_text() for path in Path(folder).glob("*.csv")] == [
        "id,note\n0,\n"
    ]


def test_rearchiving_season_overwrites_only_its_partition(spark, tmp_path):
    landed_at = datetime(2024, 3, 10, 2, 30, 0, 123456)
    store = Store(spark, tmp_path)
    seasons = ("2023-24", "2024/25 [é]*", "")
    rows = [
        tidy_league.make_game_log_row(
            "007", "home", 1, float("nan"), season=season, landed_at=landed_at
        )
        for season in seasons
    ]
    archive.write_archive(make_dataframe(spark, GAME_LOG, rows), store)
    archive.write_archive(
        make_dataframe(spark, GAME_LOG, [rows[0] | {"pts": 99.0}] * 2), store
    )

    def read_season(season):
        return archive.read_archive_partition(store, "00", season, "Regular Season")

    assert (
        read_season(seasons[0]).toArrow().to_pylist() == [rows[0] | {"pts": 99.0}] * 2
    )
    assert read_season(seasons[1]).toArrow().to_pylist() == [rows[1] | {"pts": None}]
    assert read_season(seasons[2]).toArrow().to_pylist() == [rows[2] | {"pts": None}]
    assert read_season("1999-00").isEmpty()
    assert len(read_season(seasons[1]).inputFiles()) == 1
    first_version_files = Path(store.folders(archive.ARCHIVE_TABLE)[0]).rglob("*.json")
    assert ["pts" in json.loads(path.read_text()) for path in first_version_files] == [
        False
    ] * 3


def test_clustered_files_have_non_overlapping_key_ranges(
    spark, many_slices, awkward_folder, tmp_path
):
    queries.clustered_write(spark, awkward_folder, tmp_path)
    for layout in LAYOUTS:
        (folder,) = Store(spark, tmp_path).folders(layout.name)
        files = [pq.read_table(path) for path in sorted(Path(folder).glob("*.parquet"))]
        sort_keys = [
            [(value is not None, value) for value in row]
            for file in files
            for row in collect_rows(file, *layout.keys)
        ]
        source_table = query_duckdb(awkward_folder, f"FROM {layout.table.name}")

        assert len(files) > 1
        assert all(
            first <= second
            for first, second in pairwise(
                sort_keys[::-1] if layout.descending else sort_keys
            )
        )
        assert Counter(row for file in files for row in collect_rows(file)) == Counter(
            collect_rows(source_table)
        )


def test_sample_is_stratified_ten_percent_with_all_related_rows(
    spark, medium_folder, tmp_path
):
    league = read_league(spark, medium_folder)
    sampled_games = queries.sample_league(
        spark, medium_folder, tmp_path / "sample"
    ).collect()
    sample = read_league(spark, tmp_path / "sample")

    all_games = collect_rows(league[GAMES.name], "season", "game_id")
    for season, game_count in Counter(season for season, _ in all_games).items():
        median_id = sorted(
            game_id for game_season, game_id in all_games if game_season == season
        )[game_count // 2]
        sampled_ids = [row.game_id for row in sampled_games if row.season == season]
        assert len(sampled_ids) == math.ceil(game_count / 10)
        assert abs(
            sum(game_id < median_id for game_id in sampled_ids) - len(sampled_ids) / 2
        ) <= 2 * math.sqrt(len(sampled_ids))

    lines_per_game = Counter(
        game_id for (game_id,) in collect_rows(league[LINES.name], "game_id")
    )
    assert all(row.lines == lines_per_game[row.game_id] for row in sampled_games)
    assert sample[LINES.name].count() == sum(row.lines for row in sampled_games)

    def collect_ids(table, *columns):
        return {
            value for row in collect_rows(sample[table], *columns) for value in row
        } - {None}

    related_keys = {
        "players": ("player_id", collect_ids(LINES.name, "player_id")),
        "injuries": ("player_id", collect_ids("players", "player_id")),
        "advanced_player_metrics": ("player_id", collect_ids("players", "player_id")),
        "teams": (
            "team_id",
            collect_ids("players", "team_id")
            | collect_ids("games", "home_team_id", "away_team_id"),
        ),
    }
    for table, (column, expected_ids) in related_keys.items():
        assert sample[table].count() == sum(
            value in expected_ids for (value,) in collect_rows(league[table], column)
        )

    repartitioned_league = {
        **league,
        GAMES.name: league[GAMES.name]
        .repartition(5)
        .sortWithinPartitions("away_score"),
    }
    assert set(
        exports.export_sample(repartitioned_league, Store(spark)).collect()
    ) == set(sampled_games)


def test_cli_shows_and_exports_results_and_exits_nonzero_on_rejected_import(
    spark, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr("courtside.cli.start_session", lambda: spark)
    folder = write_tables(tmp_path / "league", tidy_league.league())

    assert main(["top_scoring", folder, "--limit", "1"]) == 0
    stdout = capsys.readouterr().out
    assert "Ira Vance" in stdout
    assert "Jo Abara" not in stdout

    assert (
        main(
            [
                "sql",
                folder,
                "SELECT count(*) AS clubs FROM teams",
                "--export",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert list(read_csv_files(capsys.readouterr().out.strip())) == [[["clubs"], ["2"]]]

    assert main(["import_season", folder, "--max-games", "5", "--no-profiles"]) == 1
