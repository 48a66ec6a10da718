"""Streaming jobs for the live tables. Each takes a stream and a store root, and returns an unstarted writer.

Corrections arrive weeks late and must still be applied, so no job uses a watermark and state never expires.
State that grows with the number of stat lines is therefore kept in the store's tables, not in Spark's state store.
Each batch writes only the keys it changes, and merges are order-independent, so the results do not depend on
arrival order or batch boundaries.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from courtside.analysis.injuries import is_valid_report, get_latest_statuses
from courtside.functions.arithmetic import truncated
from courtside.functions.logic import all_not_null
from courtside.functions.parsing import has_playing_time, to_date
from courtside.ingest.box_scores import (
    TRADITIONAL,
    normalize_v3,
    is_player_row,
    integer_count_columns,
)
from courtside.ingest.games import MAIN_LEAGUE, aggregate_game_sides
from courtside.operators.joins import lookup_join
from courtside.operators.ranges import compute_covering_ranges, in_ranges
from courtside.operators.ranking import get_latest_records, get_top_n
from courtside.reports.league import join_players_to_teams
from courtside.reports.totals import (
    SUMMED_COLUMNS,
    build_rollup_aggregates,
    build_consistency_metrics,
    aggregate_line_totals,
)
from courtside.sources.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from courtside.sources.scratch import materialize
from courtside.sources.store import Draft
from courtside.streaming.runner import publish_batches

LIVE_GAMES = KeyedTable(
    "live_games", ("league_id", "season", "season_type", "api_game_id")
)
LIVE_LINES = KeyedTable(
    "live_lines", ("api_game_id", "player_id"), precedence=("row_ordinal",)
)
PLAYER_AVERAGES = KeyedTable("player_averages", ("player_id",))
INJURY_STATUSES = KeyedTable("injury_statuses", ("player_id",))
INVALID_REPORTS = "unusable_reports"
LEADERBOARD = "leaderboard"
WEEKLY_SCORING = KeyedTable("weekly_scoring", ("team_id", "week_start"))
_TEAM_SCORES = KeyedTable(
    "team_scores",
    ("week_start", "team_id", "game_date", "api_game_id"),
    precedence=("landed_at", "score"),
)
_PROCESSED_LINES = "counted_lines"


def pair_games(game_log: DataFrame, root: str) -> DataStreamWriter:
    """Maintain `LIVE_GAMES`: insert a game once both teams' rows arrive, and delete it if a third row arrives."""
    games = aggregate_game_sides(game_log, within=LIVE_GAMES.key[:-1]).select(
        *LIVE_GAMES.key,
        "game_date",
        "home_team_id",
        "away_team_id",
        "home_score",
        "away_score",
        "completed_at",
        (~F.col("paired")).alias(TOMBSTONE_COLUMN),
    )
    return publish_batches(
        games, root, lambda batch_df, draft: LIVE_GAMES.upsert(draft, batch_df)
    )


def upsert_box_lines(box_v3: DataFrame, root: str) -> DataStreamWriter:
    """Upsert the highest-ordinal row per game and player into `LIVE_LINES`; a row with no playing time is a delete."""
    player_rows = normalize_v3(box_v3).filter(is_player_row(TRADITIONAL))
    tombstone = (~has_playing_time(player_rows.minutes_text)).alias(TOMBSTONE_COLUMN)
    lines = player_rows.select(
        *LIVE_LINES.key,
        "row_ordinal",
        "team_id",
        "minutes_text",
        *integer_count_columns(),
        tombstone,
    )

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        LIVE_LINES.upsert(
            draft, get_latest_records(batch_df, LIVE_LINES.key, *LIVE_LINES.precedence)
        )

    return publish_batches(lines, root, process_batch)


def track_player_averages(
    lines: DataFrame, root: str, players: DataFrame, teams: DataFrame
) -> DataStreamWriter:
    """Maintain `PLAYER_AVERAGES` and its running totals for players on known teams, counting each `stat_id` once."""
    player_teams = join_players_to_teams(players, teams).select("player_id", "team")
    metrics = {"games": F.col("lines_with_points"), **build_consistency_metrics()}

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        totals = aggregate_line_totals(
            _deduplicate_and_record_lines(batch_df, draft), ["player_id"]
        )
        if PLAYER_AVERAGES.name in draft:
            stored_df = (
                PLAYER_AVERAGES.read(draft)
                .join(totals, "player_id", "left_semi")
                .select(*totals.columns)
            )
            totals = (
                totals.unionByName(stored_df)
                .groupBy("player_id")
                .agg(*build_rollup_aggregates())
            )
        PLAYER_AVERAGES.upsert(
            draft, totals.join(player_teams, "player_id").withColumns(metrics)
        )

    return publish_batches(
        lines.select("stat_id", "player_id", *SUMMED_COLUMNS), root, process_batch
    )


def _deduplicate_and_record_lines(lines: DataFrame, draft: Draft) -> DataFrame:
    """Return the distinct lines with an unprocessed `stat_id`, and record those IDs as processed."""
    new_lines = lines.distinct()
    if _PROCESSED_LINES in draft:
        # IDs are stored sorted, so the scan skips history outside the batch's ID ranges, even when it has late rows.
        seen_ids = draft.read(_PROCESSED_LINES).filter(
            in_ranges("stat_id", compute_covering_ranges(lines, "stat_id"))
        )
        new_lines = new_lines.join(seen_ids, "stat_id", "left_anti")
    new_lines = materialize(new_lines)
    draft.append_batch(
        _PROCESSED_LINES, _select_sorted_ids(new_lines), condense=_select_sorted_ids
    )
    return new_lines


def _select_sorted_ids(lines: DataFrame) -> DataFrame:
    return lines.select("stat_id").sortWithinPartitions("stat_id")


def track_injury_status(injuries: DataFrame, root: str) -> DataStreamWriter:
    """Maintain `INJURY_STATUSES` and quarantine invalid reports in `INVALID_REPORTS`."""

    def process_batch(reports: DataFrame, draft: Draft) -> None:
        stored_df = None
        if INJURY_STATUSES.name in draft:
            stored_df = INJURY_STATUSES.read(draft).join(
                reports.select("player_id").distinct(), "player_id", "left_semi"
            )
        INJURY_STATUSES.upsert(draft, get_latest_statuses(reports, stored_df))
        draft.append_batch(INVALID_REPORTS, reports.filter(~is_valid_report()))

    return publish_batches(injuries, root, process_batch)


def track_top_lines(
    lines: DataFrame, root: str, games: DataFrame, limit: int = 5
) -> DataStreamWriter:
    """Maintain `LEADERBOARD`, the highest-scoring stat lines of each season.

    No other state is needed: a redelivered line is either already on the leaderboard or ranks below the cutoff again.
    """
    game_lookup = games.filter(F.isnotnull("season")).select(
        "game_id", "season", "game_date"
    )
    columns = ["stat_id", "player_id", "game_date", "points"]

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        candidates = lookup_join(
            batch_df.filter(F.isnotnull("points")), game_lookup, ["game_id"]
        ).select("season", *columns)
        if LEADERBOARD in draft:
            candidates = candidates.unionByName(draft.read(LEADERBOARD).drop("place"))
        top_lines = get_top_n(
            candidates.distinct(), [F.desc("points"), "stat_id"], limit, per=["season"]
        )
        draft.replace(LEADERBOARD, top_lines.select("season", "place", *columns))

    return publish_batches(lines, root, process_batch)


def track_weekly_scoring(game_log: DataFrame, root: str) -> DataStreamWriter:
    """Maintain `WEEKLY_SCORING` by game week rather than arrival week, using each team's latest score per game."""
    reported_scores = (
        game_log.filter(F.col("league_id") == MAIN_LEAGUE)
        .withColumns(
            {"game_date": to_date(F.col("game_date")), "score": truncated(F.col("pts"))}
        )
        .filter(all_not_null("api_game_id", "team_id", "game_date", "score"))
        .withColumn("week_start", F.trunc("game_date", "week"))
        .select(*_TEAM_SCORES.key, "landed_at", "score")
    )

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        _TEAM_SCORES.upsert(
            draft,
            get_latest_records(batch_df, _TEAM_SCORES.key, *_TEAM_SCORES.precedence),
        )
        # A correction can lower a week's maximum score, so recompute the affected weeks from the per-game scores.
        affected_weeks = [
            row.week_start for row in batch_df.select("week_start").distinct().collect()
        ]
        scores = _TEAM_SCORES.read(draft).filter(
            F.col("week_start").isin(affected_weeks)
        )
        totals = scores.groupBy(*WEEKLY_SCORING.key).agg(
            F.count("*").alias("games"),
            F.sum("score").alias("points"),
            F.max("score").alias("best_points"),
        )
        affected_keys = batch_df.select(*WEEKLY_SCORING.key).distinct()
        WEEKLY_SCORING.upsert(
            draft, totals.join(affected_keys, affected_keys.columns, "left_semi")
        )

    return publish_batches(reported_scores, root, process_batch)
