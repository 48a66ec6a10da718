"""Backfills that build each live table by replaying a stored table through its streaming job."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from courtside.ingest.box_scores import ADVANCED, TRADITIONAL
from courtside.reports.totals import TOTAL_COLUMNS
from courtside.schema import BOX_V3, GAME_LOG, GAMES, INJURIES, LINES, PLAYERS, TEAMS
from courtside.sources.tables import read_table, read_tables
from courtside.streaming import jobs
from courtside.streaming.matching import MATCHED_LINES, match_advanced_rows
from courtside.streaming.runner import replay


def stream_game_pairing(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Return the games whose home and away rows have both arrived, regardless of arrival time."""
    game_log = read_table(spark, source, GAME_LOG)
    return jobs.LIVE_GAMES.read(
        replay(game_log, GAME_LOG, "landed_at", jobs.pair_games, destination)
    )


def stream_box_upsert(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Return the V3 box-score lines, with corrections applied as upserts."""
    box = read_table(spark, source, BOX_V3)
    return jobs.LIVE_LINES.read(
        replay(box, BOX_V3, "landed_at", jobs.upsert_box_lines, destination)
    )


def stream_player_averages(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Return each player's running averages and scoring spread, computed from deduplicated lines."""
    lines, players, teams = read_tables(spark, source, LINES, PLAYERS, TEAMS)
    job = partial(jobs.track_player_averages, players=players, teams=teams)
    store = replay(
        lines, LINES, "stat_id", job, destination, fixed_tables=[players, teams]
    )
    return jobs.PLAYER_AVERAGES.read(store).drop(*TOTAL_COLUMNS)


def stream_injury_status(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Return each player's latest injury status from reports that arrive out of order."""
    injuries = read_table(spark, source, INJURIES)
    return jobs.INJURY_STATUSES.read(
        replay(injuries, INJURIES, "injury_id", jobs.track_injury_status, destination)
    )


def stream_top_lines(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Return each season's five highest-scoring stat lines."""
    lines, games = read_tables(spark, source, LINES, GAMES)
    job = partial(jobs.track_top_lines, games=games)
    return replay(lines, LINES, "stat_id", job, destination, fixed_tables=[games]).read(
        jobs.LEADERBOARD
    )


def stream_weekly_scoring(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Return each team's weekly scoring, with late rows and corrections assigned to the week of the game."""
    game_log = read_table(spark, source, GAME_LOG)
    return jobs.WEEKLY_SCORING.read(
        replay(game_log, GAME_LOG, "landed_at", jobs.track_weekly_scoring, destination)
    )


def stream_advanced_match(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Return every played V3 row, flagged by whether its advanced metrics arrived within a day of it."""

    def job(box: DataFrame, root: str) -> DataStreamWriter:
        return match_advanced_rows(
            box.filter(box.feed == TRADITIONAL), box.filter(box.feed == ADVANCED), root
        )

    return MATCHED_LINES.read(
        replay(read_table(spark, source, BOX_V3), BOX_V3, "landed_at", job, destination)
    )
