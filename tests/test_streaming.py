"""Tests for streaming tables across micro-batches, restarts and out-of-order data."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from courtside.catalog import discover_queries, load_equivalent_sql
from courtside.operators.sequences import running
from courtside.schema import BOX_V3, GAME_LOG, GAMES, INJURIES, LINES, PLAYERS, TEAMS
from courtside.sources.filesystem import Folder
from courtside.sources.scratch import materialize
from courtside.sources.store import Store
from courtside.streaming import jobs, matching, queries
from courtside.streaming.matching import MATCHED_LINES, match_advanced_rows
from courtside.streaming.runner import read_landing_stream
from tests.awkward_league import RandomDataGenerator, generate_edge_case_tables
from tests.support import (
    query_duckdb,
    assert_same_rows,
    make_dataframe,
    collect_rows,
    count_scanned_rows,
    write_parquet_file,
    write_tables,
)
from tests.tidy_league import LANDED_AT, box_row, league, line, make_game_log_row


class StreamingJobHarness:
    """Run a streaming job on one input file at a time.

    The first run on each file is interrupted after the store publishes the batch but before Spark commits it to the
    checkpoint. The second run therefore replays the same batch.
    """

    def __init__(self, spark, folder, table, job):
        self.spark = spark
        self.table = table
        self.job = job
        self.landing = folder / "landing"
        self.root = str(folder / "store")

    def land(self, *rows) -> Store:
        version = Store(self.spark, self.root).version
        write_parquet_file(self.landing / f"{version}.parquet", self.table, rows)
        create_text = Folder.create_text

        def publish_and_interrupt(folder, name, text):
            create_text(folder, name, text)
            raise InterruptedError

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            patch.setattr(Folder, "create_text", publish_and_interrupt)
            self.catch_up()
        self.catch_up()

        store = Store(self.spark, self.root)
        assert store.version == version + 1
        return store

    def catch_up(self):
        stream_df = read_landing_stream(self.spark, str(self.landing), self.table)
        self.job(stream_df, self.root).trigger(
            availableNow=True
        ).start().awaitTermination()


def test_game_is_emitted_when_both_sides_arrive_and_retracted_on_third_row(
    spark, tmp_path
):
    harness = StreamingJobHarness(spark, tmp_path, GAME_LOG, jobs.pair_games)

    def run_batch(*rows):
        return collect_rows(
            jobs.LIVE_GAMES.read(harness.land(*rows)),
            "home_score",
            "away_score",
            "completed_at",
        )

    assert run_batch(make_game_log_row("1", "away", 2, 80.9)) == []
    assert run_batch(
        make_game_log_row(
            "1", "home", 1, 90.0, landed_at=LANDED_AT - timedelta(days=400)
        )
    ) == [(90, 80, LANDED_AT)]
    assert run_batch(make_game_log_row("1", "away", 2, 80.9)) == []


def test_upsert_keeps_highest_ordinal_regardless_of_arrival_order(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, BOX_V3, jobs.upsert_box_lines)

    def run_batch(*rows):
        return sorted(
            collect_rows(
                jobs.LIVE_LINES.read(harness.land(*rows)), "player_id", "row_ordinal"
            )
        )

    make_row = partial(box_row, "1", "traditional")
    assert run_batch(
        make_row(5, 10), make_row(2, 11), make_row(8, 12, minutes_text="0:00")
    ) == [(10, 5), (11, 2)]
    assert run_batch(
        make_row(1, 10), make_row(6, 11, minutes_text=None), make_row(3, 12)
    ) == [(10, 5)]
    assert run_batch(make_row(5, 10), make_row(7, 11)) == [(10, 5), (11, 7)]


def test_redelivered_line_does_not_change_averages(spark, tmp_path):
    players_df, teams_df = (
        make_dataframe(spark, table, league()[table]) for table in (PLAYERS, TEAMS)
    )
    harness = StreamingJobHarness(
        spark,
        tmp_path,
        LINES,
        partial(jobs.track_player_averages, players=players_df, teams=teams_df),
    )

    def run_batch(*rows):
        averages_df = jobs.PLAYER_AVERAGES.read(harness.land(*rows))
        return sorted(
            collect_rows(
                averages_df,
                "player_id",
                "games",
                "average_points",
                "points_standard_deviation",
            )
        )

    first = line(5, 100, 10, 10)
    assert run_batch(first, first, line(6, 100, 20, 4), line(7, 100, 99, 1)) == [
        (10, 1, 10.0, None),
        (20, 1, 4.0, None),
    ]
    assert run_batch(first, line(1, 101, 10, 20), line(9, 101, 10, 30)) == [
        (10, 3, 20.0, 10.0),
        (20, 1, 4.0, None),
    ]


def test_stale_injury_report_does_not_overwrite_newer_status(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, INJURIES, jobs.track_injury_status)
    injured_report, cleared_report, _ = league()[INJURIES]

    harness.land(cleared_report, cleared_report | {"status": "available"})
    store = harness.land(injured_report, injured_report | {"report_date": None})
    assert collect_rows(jobs.INJURY_STATUSES.read(store)) == [
        (20, date(2024, 1, 8), "Available", None, date(2024, 1, 2))
    ]
    assert sorted(collect_rows(store.read(jobs.INVALID_REPORTS), "status")) == [
        ("Out",),
        ("available",),
    ]
    store = harness.land(cleared_report | {"status": "Doubtful"})
    assert collect_rows(jobs.INJURY_STATUSES.read(store), "status") == [("Doubtful",)]


def test_leaderboard_deduplicates_lines(spark, tmp_path):
    games_df = make_dataframe(spark, GAMES, league()[GAMES])
    harness = StreamingJobHarness(
        spark, tmp_path, LINES, partial(jobs.track_top_lines, games=games_df, limit=2)
    )

    def run_batch(*rows):
        return sorted(
            collect_rows(harness.land(*rows).read(jobs.LEADERBOARD), "place", "stat_id")
        )

    assert run_batch(
        line(5, 100, 10, 40), line(6, 100, 11, 30), line(7, 999, 20, 99)
    ) == [(1, 5), (2, 6)]
    assert run_batch(line(5, 100, 10, 40), line(2, 101, 20, 30)) == [(1, 5), (2, 2)]


def test_late_correction_updates_original_week(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, GAME_LOG, jobs.track_weekly_scoring)

    def run_batch(*rows):
        return sorted(
            collect_rows(jobs.WEEKLY_SCORING.read(harness.land(*rows)).drop("team_id"))
        )

    thursday, sunday, monday = (
        make_game_log_row(day, "home", 1, points, game_date=f"2024-01-{day}")
        for day, points in (("04", 120), ("07", 90), ("08", 70))
    )
    next_week = (date(2024, 1, 8), 1, 70, 70)
    assert run_batch(thursday, sunday, monday) == [
        (date(2024, 1, 1), 2, 210, 120),
        next_week,
    ]
    correction = thursday | {"pts": 80.0, "landed_at": LANDED_AT + timedelta(days=90)}
    stale_row = sunday | {"pts": 200.0, "landed_at": LANDED_AT - timedelta(seconds=1)}
    assert run_batch(correction, stale_row) == [
        (date(2024, 1, 1), 2, 170, 90),
        next_week,
    ]


def test_line_is_emitted_immediately_and_matched_when_advanced_row_arrives(
    spark, tmp_path
):
    harness = StreamingJobHarness(
        spark,
        tmp_path,
        BOX_V3,
        lambda box_df, root: match_advanced_rows(box_df, box_df, root),
    )

    def run_batch(*rows):
        return dict(
            collect_rows(
                MATCHED_LINES.read(harness.land(*rows)), "player_id", "usage_rate"
            )
        )

    def make_advanced(ordinal, player_id, delay):
        return box_row(
            "1",
            "advanced",
            ordinal,
            player_id,
            usage_percentage=float(ordinal),
            landed_at=LANDED_AT + delay,
        )

    day = timedelta(hours=24)
    microsecond = timedelta(microseconds=1)
    assert run_batch(
        *(box_row("1", "traditional", player_id, player_id) for player_id in (10, 11)),
        make_advanced(7, 12, -day),
    ) == {
        10: None,
        11: None,
    }
    assert run_batch(
        make_advanced(5, 10, day), make_advanced(6, 11, day + microsecond)
    ) == {10: 5.0, 11: None}
    assert run_batch(
        make_advanced(4, 10, -day), box_row("1", "traditional", 12, 12)
    ) == {10: 5.0, 11: None, 12: 7.0}


def test_matching_is_correct_with_skewed_join_key(spark, many_slices, tmp_path):
    rng = RandomDataGenerator(4)
    rows = [
        box_row(
            "1",
            feed,
            ordinal,
            player_id,
            usage_percentage=float(ordinal),
            landed_at=rng.landing() + delay,
        )
        for feed in ("traditional", "advanced")
        for ordinal, player_id in enumerate([10] * 300 + [11, 12])
        for delay in [timedelta(days=rng.randrange(120 if player_id == 10 else 1))]
    ]
    folder = write_tables(tmp_path, {BOX_V3: rng.with_copies(rows)})
    expected = query_duckdb(folder, load_equivalent_sql()["stream_advanced_match"])
    assert_same_rows(
        collect_rows(queries.stream_advanced_match(spark, folder)),
        collect_rows(expected),
    )


def test_replay_runs_in_multiple_batches_and_is_idempotent(
    spark, awkward_folder, tmp_path
):
    expected = collect_rows(
        query_duckdb(awkward_folder, load_equivalent_sql()["stream_game_pairing"])
    )
    for _ in range(2):
        assert_same_rows(
            collect_rows(queries.stream_game_pairing(spark, awkward_folder, tmp_path)),
            expected,
        )
        assert Store(spark, tmp_path).version == 3


def test_incremental_replay_matches_full_recompute(spark, awkward_folder, tmp_path):
    tables = generate_edge_case_tables(seed=1)
    partial_tables = {
        table: tables[table][::2] for table in (GAME_LOG, BOX_V3, LINES, INJURIES)
    }
    folder = write_tables(tmp_path / "earlier", tables | partial_tables)

    def check_query(name):
        discover_queries()[name](spark, folder, tmp_path / name)
        result_df = discover_queries()[name](spark, awkward_folder, tmp_path / name)
        assert_same_rows(
            collect_rows(result_df),
            collect_rows(query_duckdb(awkward_folder, load_equivalent_sql()[name])),
        )
        assert Store(spark, tmp_path / name).version == 4

    with ThreadPoolExecutor(max_workers=7) as pool:
        assert (
            len(
                list(
                    pool.map(
                        check_query,
                        [
                            name
                            for name in discover_queries()
                            if name.startswith("stream_")
                        ],
                    )
                )
            )
            == 7
        )


def test_replay_resets_when_rows_are_deleted_or_static_table_changes(spark, tmp_path):
    def run_leaderboard(name, tables):
        leaders_df = queries.stream_top_lines(
            spark, write_tables(tmp_path / name, tables), tmp_path / "store"
        )
        return [
            stat_id
            for _, stat_id in sorted(collect_rows(leaders_df, "place", "stat_id"))
        ]

    assert run_leaderboard("one game", league() | {GAMES: league()[GAMES][:1]}) == [
        1,
        2,
    ]
    assert run_leaderboard("both games", league()) == [1, 3, 2, 4]
    assert run_leaderboard("a line fewer", league() | {LINES: league()[LINES][1:]}) == [
        3,
        2,
        4,
    ]


@pytest.mark.parametrize("module", [jobs, matching], ids=["averages", "matching"])
def test_late_row_does_not_trigger_scan_of_subsequent_history(
    spark, tmp_path, monkeypatch, module
):
    if module is jobs:
        dimensions = {
            table.name: make_dataframe(spark, table, league()[table])
            for table in (PLAYERS, TEAMS)
        }
        harness = StreamingJobHarness(
            spark, tmp_path, LINES, partial(jobs.track_player_averages, **dimensions)
        )
    else:
        harness = StreamingJobHarness(
            spark,
            tmp_path,
            BOX_V3,
            lambda box_df, root: match_advanced_rows(box_df, box_df, root),
        )

    def run_batch(row_ids):
        rows = [
            line(n, 100, 10, 1)
            | box_row("1", "traditional", n, 10, landed_at=LANDED_AT + timedelta(n))
            for n in row_ids
        ]
        write_parquet_file(
            harness.landing / f"{row_ids[-1]}.parquet", harness.table, rows
        )
        harness.catch_up()

    for start in range(0, 400, 100):
        run_batch(range(start, start + 100))
    scanned_counts = []
    monkeypatch.setattr(
        module,
        "materialize",
        lambda df: scanned_counts.append(count_scanned_rows(df)) or materialize(df),
    )
    run_batch([50, 1000])
    assert len(scanned_counts) == 1 and 100 <= scanned_counts[0] < 110


def run_line_matching_stream(spark, folder, *batches):
    harness = StreamingJobHarness(
        spark,
        folder,
        BOX_V3,
        lambda box_df, root: match_advanced_rows(box_df, box_df, root),
    )
    for batch_id, rows in enumerate(batches):
        write_parquet_file(harness.landing / f"{batch_id}.parquet", BOX_V3, rows)
        harness.catch_up()
    return collect_rows(
        MATCHED_LINES.read(Store(spark, harness.root)),
        "row_ordinal",
        "player_id",
        "usage_rate",
    )


def make_advanced_row(ordinal, player_id, **overrides):
    return box_row(
        "1",
        "advanced",
        ordinal,
        player_id,
        usage_percentage=float(ordinal),
        **overrides,
    )


def test_only_players_with_multiple_rows_in_a_feed_are_sorted_by_time(
    spark, tmp_path, monkeypatch
):
    sorted_player_ids = set()

    def record_and_run(df, *args, **kwargs):
        sorted_player_ids.update(collect_rows(df.select("player_id")))
        return running(df, *args, **kwargs)

    monkeypatch.setattr(matching, "running", record_and_run)
    rows = [
        row
        for n in range(20)
        for row in (box_row("1", "traditional", n, n), make_advanced_row(n, n))
    ]
    matched = run_line_matching_stream(
        spark, tmp_path, [*rows, make_advanced_row(50, 7)]
    )
    assert sorted(matched) == [(n, n, 50.0 if n == 7 else n) for n in range(20)]
    assert sorted_player_ids == {(7,)}


def test_matching_handles_duplicates_nulls_and_shared_ordinals(spark, tmp_path):
    def make_line(ordinal, player_id, **overrides):
        return box_row("1", "traditional", ordinal, player_id) | overrides

    lines = [
        make_line(1, 1),
        make_line(1, 1),
        make_line(2, 2, landed_at=None),
        make_line(3, 3),
        make_line(4, 4, api_game_id=None),
    ]
    lines += [make_line(5, 5), make_line(5, 6), *[make_line(7, 7, landed_at=None)] * 2]
    next_batch = [make_advanced_row(n, n) for n in (1, 2, 6, 7, 8, 9)] + [
        make_advanced_row(3, 3, landed_at=None),
        make_line(None, 8),
    ]
    assert_same_rows(
        run_line_matching_stream(spark, tmp_path, lines, next_batch),
        [(1, 1, 1.0), (3, 3, None), (5, 6, 6.0), (None, 8, 8.0)],
    )
