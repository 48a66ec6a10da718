"""Test that CSV file ingestion never drops, splits or adds records and rejects type errors. All bad data is synthetic."""

import csv
import io
import json
import random

import pytest
from pyspark.sql import functions as F

from courtside.functions.text import csv_fields
from courtside.plans import queries
from courtside.plans.loading import QUARANTINE, VIOLATIONS
from courtside.quality.queries import check_types
from courtside.schema import (
    BOX_V2,
    BOX_V3,
    CSV_RECORDS,
    GAME_LOG,
    INJURIES,
    LINES,
    SEASON_METRICS,
)
from courtside.sources.csv_files import read_csv, write_csv
from courtside.sources.csv_records import read_records
from courtside.sources.deliveries import decode_league, read_delivery_folders
from courtside.sources.store import Store
from courtside.sources.tables import read_table
from tests import tidy_league
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    make_dataframe,
    count_file_scans,
    recorded_exchanges,
    recorded_passes,
    collect_rows,
    settings,
)
from tests.tidy_league import box_row, write_csv_folder


def test_records_match_python_csv_reader_across_split_boundaries(spark, tmp_path):
    rng = random.Random(0)
    fragments = ['"', '"', '""', ",", ',"', "\n", "\r\n", "\r", "é", "ab", " "]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(150)))
        + 'x"'
        + rng.choice(["", "\r"])
        for _ in range(30)
    ]
    texts += ["", "\n\r\n", 'a\n"' + "a field across many splits\n" * 20 + '",b\n']
    for file_no, text in enumerate(texts):
        (tmp_path / f"{file_no}.csv").write_bytes(
            text.encode("utf-8-sig" if file_no % 2 else "utf-8")
        )

    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "64",
            "spark.sql.files.maxPartitionNum": "4",
        },
    ):
        records_df = read_records(spark, str(tmp_path))
    file_no = F.regexp_extract("file", r"(\d+)\.csv$", 1).cast("int").alias("number")
    actual = collect_rows(
        records_df.select(
            file_no, "record_no", csv_fields(records_df.record_text).alias("fields")
        )
    )
    expected = [
        (file_no, record_no, fields)
        for file_no, text in enumerate(texts)
        for record_no, fields in enumerate(
            filter(None, csv.reader(io.StringIO(text, newline="")))
        )
    ]
    assert sorted(actual) == expected


def test_read_csv_handles_per_file_headers_and_mixed_line_endings(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b'injury_id,status,description\r\n1,Out,"a\r\nb"\n2,Out,Flu\n3,Out,Cold'
    )
    (tmp_path / "b.csv").write_bytes(
        b'note,injury_id,status\n"x\n9,9,9",4,Out\r\n\r\n,5\r\n'
    )
    assert sorted(
        collect_rows(
            read_csv(spark, str(tmp_path), INJURIES),
            "injury_id",
            "status",
            "description",
        )
    ) == [
        (1, "Out", "a\r\nb"),
        (2, "Out", "Flu"),
        (3, "Out", "Cold"),
        (4, "Out", None),
        (5, None, None),
    ]


def test_doubles_of_any_magnitude_round_trip_exactly(spark, tmp_path):
    numbers = [-1e-7, 5e-324, 0.0005, 0.1, 12345678.5, 1.7976931348623157e308]
    metrics_df = make_dataframe(
        spark,
        SEASON_METRICS,
        [{"metric_id": 1, "usage_rate": number} for number in numbers],
    )
    write_csv(metrics_df, str(tmp_path / "advanced_player_metrics.csv"))
    assert sorted(
        collect_rows(read_table(spark, str(tmp_path), SEASON_METRICS), "usage_rate")
    ) == list(zip(numbers))


def test_delivery_folders_are_loaded_independently_and_reported(spark, tmp_path):
    root = tmp_path / "in[box]"
    tables = tidy_league.league()
    write_csv_folder(root / "1", tables)
    write_csv_folder(root / "2", tables | {LINES: [*tables[LINES], tables[LINES][0]]})
    write_csv_folder(root / "3", {})
    (root / "3" / "teams.csv").touch()
    (root / "3" / "teams.csv.bak").write_text("team_id\njunk")
    report_rows = (
        queries.csv_folder_reports(spark, str(root), tmp_path / "league[2024]")
        .toArrow()
        .to_pylist()
    )

    def get_report(name, *columns):
        sorted_rows = sorted(
            report_rows, key=lambda row: (row["delivery_id"], row["row_no"])
        )
        return [
            tuple(row[column] for column in columns)
            for row in sorted_rows
            if row["report"] == name
        ]

    assert get_report("rows_loaded", "records", "bad_records", "rows_loaded") == [
        *[(2, 0, 2), (3, 0, 3), (2, 0, 2), (4, 0, 4), (3, 0, 3), (2, 0, 2)],
        *[(2, 0, 0), (3, 0, 0), (2, 0, 0), (5, 2, 0), (3, 0, 0), (2, 0, 0)],
        *[(0, 0, 0)] * 6,
    ]
    assert get_report("top_scoring", "delivery_id", "points") == [
        (1, 31),
        (1, 31),
        (1, 18),
        (1, 9),
    ]
    assert get_report("injuries", "description") == [("Flu",), ('Ankle, "mild"\nrest',)]
    assert get_report("offensive_leaders", "player") == [("Kit Moss",), ("Ira Vance",)]
    violations_df = Store(spark, tmp_path / "league[2024]").read(VIOLATIONS)
    assert set(collect_rows(violations_df, "delivery_id", "record_no")) == {
        (2, 1),
        (2, 5),
    }


def test_feed_type_errors_fail_import_or_are_quarantined(spark, tmp_path):
    feeds = tidy_league.feeds() | {BOX_V2: []}
    feeds[BOX_V3][0]["points"] = "3l"
    feeds[BOX_V3][3]["offensive_rating"] = "1.2E2"
    feeds[INJURIES][0]["expected_return_date"] = "2024-02-30"
    # Invalid records outside the imported season must be ignored.
    feeds[BOX_V3].append(box_row("999", "traditional", 1, 10, points="x"))
    feeds[GAME_LOG].append(
        tidy_league.make_game_log_row("999", "home", 1, "x", season="2024-25")
    )
    source = write_csv_folder(tmp_path / "feeds", feeds)
    destination = tmp_path / "store"

    report_df = queries.import_season(spark, source, destination, profiles=False)
    assert sorted(collect_rows(report_df.filter("bad_rows > 0 OR published"))) == [
        ("advanced_player_metrics", 3, 1, False, 0),
        ("injuries", 3, 1, False, 0),
        ("player_game_stats", 4, 1, False, 0),
    ]
    assert LINES.name not in Store(spark, destination)

    queries.import_season_quarantine(
        spark, source, destination, injuries=False, profiles=False
    )
    store = Store(spark, destination)
    quarantined_rows = collect_rows(store.read(QUARANTINE), "reason", "row")
    failures = [
        (reason, *json.loads(row)["failed_fields"][0].values())
        for reason, row in quarantined_rows
    ]
    assert sorted(failures) == [
        ("type", "offensive_rating", "1.2E2"),
        ("type", "points", "3l"),
    ]
    assert sorted(collect_rows(store.read(LINES.name), "points")) == [
        (9,),
        (18,),
        (31,),
    ]
    with pytest.raises(ValueError, match="record 1 of .*injuries.csv.*2024-02-30"):
        read_table(spark, source, INJURIES)


def test_checking_all_six_delivery_file_types_uses_two_scans(spark, small_folder):
    assert get_executed_plan(check_types(spark, small_folder)).count("FileScan") == 2
    decoded_tables = decode_league(read_table(spark, small_folder, CSV_RECORDS))
    assert not any(
        small_folder in file
        for df in decoded_tables.values()
        for file in df.inputFiles()
    )


def test_folder_load_shuffles_text_only_for_multiline_records(spark, tmp_path):
    tables = tidy_league.league()
    injury = tables[INJURIES][0]
    tables[INJURIES] = [
        injury | {"injury_id": n, "description": "sore" if n else "left\nknee"}
        for n in range(50)
    ]
    for table, rows in tables.items():
        write_csv(
            make_dataframe(spark, table, rows).coalesce(1),
            str(tmp_path / f"{table.name}.csv"),
        )
    with recorded_exchanges() as exchanges:
        loaded_counts = dict(
            collect_rows(
                queries.csv_folder_load(spark, str(tmp_path)),
                "table_name",
                "rows_loaded",
            )
        )
    assert loaded_counts == {table.name: len(rows) for table, rows in tables.items()}
    assert all(
        exchange.rows <= 2
        for exchange in exchanges
        if {"line", "record_text"} & set(exchange.columns)
    )


def test_quote_state_and_record_numbers_carry_across_arrow_batches(spark, tmp_path):
    records = ["id,text", *(f'{n},"one' + "\n" * (n % 5) + 'two"' for n in range(40))]
    for file_name in ("a.csv", "b.csv"):
        (tmp_path / file_name).write_text("\n\n".join(records))
    size_limits = {
        "spark.sql.execution.arrow.maxBytesPerBatch": "400",
        "spark.sql.files.maxPartitionBytes": "200",
    }
    with settings(
        spark, size_limits | {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}
    ):
        actual = collect_rows(
            read_records(spark, str(tmp_path)), "record_no", "record_text"
        )
    assert sorted(actual) == sorted([*enumerate(records)] * 2)


def test_decode_league_scans_delivery_records_once(spark, tmp_path):
    write_csv_folder(tmp_path / "1", tidy_league.league())
    records_df, _ = read_delivery_folders(spark, str(tmp_path))
    with recorded_passes(spark) as recorded_dfs:
        decoded_tables = decode_league(records_df)
    assert count_file_scans([*recorded_dfs, *decoded_tables.values()], records_df) == 1


def test_decode_league_handles_empty_files_irregular_headers_and_duplicates(
    spark, tmp_path
):
    csv_by_delivery = {
        "1": '"a\nnote",status,injury_id\nx,Out,1\nx,Out,1\n,,\n',
        "2": "injury_id,status\n",
        "3": "",
        "4": "\n\ninjury_id\n7",
    }
    for delivery_id, text in csv_by_delivery.items():
        (tmp_path / delivery_id).mkdir()
        (tmp_path / delivery_id / "injuries.csv").write_text(text)
    decoded_tables = decode_league(read_delivery_folders(spark, str(tmp_path))[0])
    assert_same_rows(
        collect_rows(
            decoded_tables[INJURIES.name],
            "delivery_id",
            "record_no",
            "injury_id",
            "status",
        ),
        [(1, 1, 1, "Out"), (1, 2, 1, "Out"), (1, 3, None, None), (4, 1, 7, None)],
    )
    assert decoded_tables[LINES.name].isEmpty()
