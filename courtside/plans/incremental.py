"""Idempotent incremental updates to stored tables as new deliveries and seasons arrive."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.analysis.facts import current_lines, join_game_columns
from courtside.functions.logic import all_not_null
from courtside.operators.joins import lookup_join, with_match_flag
from courtside.operators.ranking import get_latest_records
from courtside.operators.sequences import run_number, running
from courtside.quality.rules import (
    PRIMARY_KEY_RULE,
    REQUIRED_RULE,
    TYPE_RULE,
    violations,
)
from courtside.quality.screening import deduplicate_keep_first, is_loaded, validate_rows
from courtside.reports.totals import (
    AVERAGED_COLUMNS,
    SUMMED_COLUMNS,
    TOTAL_COLUMNS,
    build_rollup_aggregates,
    average_from_totals,
    field_goal_pct,
    team_totals,
)
from courtside.schema import GAMES, LINES, PLAYERS, TEAMS, LeagueTable
from courtside.sources.csv_files import FAILED_FIELDS
from courtside.sources.deliveries import RECORD_COLUMNS, decode
from courtside.sources.keyed_table import WRITE_VERSION_COLUMN, KeyedTable
from courtside.sources.scratch import materialize
from courtside.sources.store import Store
from courtside.sources.tables import read_table, read_stored_league, supports_upserts

log = logging.getLogger(__name__)

REJECTED_GAMES = "refused_games"
INVALID_LINES = "unusable_lines"
MERGED_LINES = KeyedTable(LINES.name, LINES.unique_key)
ROSTER_OBSERVATIONS = "roster_sightings"
ROSTER_HISTORY = KeyedTable("roster_history", ("player_id", "version_no"))
TEAM_TOTALS = "team_totals"


def append_rows(table: LeagueTable, df: DataFrame, store: Store) -> int:
    """Append rows to a stored league table and return the number of rows appended.

    Raises ValueError and appends nothing if the existing and new rows together would violate a rule.
    """
    if df.isEmpty():
        return 0
    with store.publishing() as txn:
        if supports_upserts(txn, table):
            txn.replace(
                table.name, read_stored_league(txn)[table.name].select(*table.columns)
            )
        appended = txn.append(table.name, df.to(txn.read(table.name).schema))
        if (
            examples := violations(read_stored_league(txn), tables=[table])
            .select("row_id", "rule")
            .take(5)
        ):
            raise ValueError(
                f"rows of {table.name} would break rules, for example {list(map(tuple, examples))}"
            )
    return appended.count()


def initialize_games(games: DataFrame, store: Store) -> None:
    """Initialize the games table from `games` for later appends, unless it already exists."""
    if GAMES.name not in store:
        with store.publishing() as txn:
            txn.replace(
                GAMES.name, games.withColumn("delivery_id", F.lit(None).cast("bigint"))
            )


def append_delivered_games(records: DataFrame, teams: DataFrame, store: Store) -> int:
    """Append new, valid games from the delivered records and return the number appended.

    Existing rows are neither revalidated nor rewritten. Duplicate games are resolved by keeping the first valid
    record. All other records are written to `refused_games` with the rule they violate.
    """
    incoming = validate_rows(
        GAMES, materialize(decode(records, GAMES)), {TEAMS.name: teams}
    )
    incoming = with_match_flag(
        incoming, store.read(GAMES.name).select("game_id").distinct(), "stored"
    )
    outcome = F.when(is_loaded() & F.col("stored"), PRIMARY_KEY_RULE).otherwise(
        F.col("outcome")
    )
    incoming = materialize(incoming.withColumn("outcome", outcome))
    outcomes = deduplicate_keep_first(
        GAMES, incoming, F.struct("delivery_id", "record_no")
    )
    with store.publishing() as txn:
        rejected = outcomes.filter(~is_loaded()).select(
            *RECORD_COLUMNS, outcomes.outcome.alias("reason")
        )
        txn.replace(REJECTED_GAMES, rejected)
        appended = txn.append(
            GAMES.name,
            outcomes.filter(is_loaded()).select(*GAMES.columns, "delivery_id"),
        )
        txn.notes["games_appended"] = appended.count()
    log.info("appended %d games", store.notes["games_appended"])
    return store.notes["games_appended"]


def initialize_lines(lines: DataFrame, store: Store) -> None:
    """Prepare the lines table for upserts, with one row per game and player. Seed it from `lines` if it is missing."""
    if not supports_upserts(store, LINES):
        initial_lines = (
            read_table(store.spark, store.root, LINES) if LINES.name in store else lines
        )
        with store.publishing() as txn:
            txn.drop(LINES.name)
            MERGED_LINES.upsert(
                txn, current_lines(initial_lines).withColumn("action", F.lit("kept"))
            )


def upsert_delivered_lines(records: DataFrame, store: Store) -> DataFrame:
    """Upsert the latest complete record for each game and player, and return the full table.

    `action` records how this upsert affected each line. Only delivered lines are written; records with a missing
    field or a type error go to `unusable_lines`.
    """
    merge_key = list(LINES.unique_key)
    line_struct = F.struct(*LINES.columns)
    incoming = materialize(decode(records, LINES))
    is_complete = all_not_null(*LINES.columns)
    updates = get_latest_records(
        incoming.filter(is_complete), merge_key, "delivery_id", "record_no"
    ).select(*LINES.columns)
    # Semi-join the large table to the incoming keys first, to avoid the full shuffle an outer join would require.
    existing = (
        MERGED_LINES.read(store)
        .join(updates, merge_key, "left_semi")
        .select(*merge_key, line_struct.alias("stored"))
    )
    stored_line = F.col("stored")
    action = (
        F.when(stored_line.isNull(), "inserted")
        .when(line_struct == stored_line, "unchanged")
        .otherwise("updated")
    )
    reason = F.when(F.size(FAILED_FIELDS) > 0, TYPE_RULE).otherwise(REQUIRED_RULE)

    with store.publishing() as txn:
        txn.replace(
            INVALID_LINES,
            incoming.filter(~is_complete).select(
                *RECORD_COLUMNS, reason.alias("reason")
            ),
        )
        MERGED_LINES.upsert(
            txn,
            updates.join(existing, merge_key, "left").select(
                *LINES.columns, action.alias("action")
            ),
        )
    current_action = F.when(
        F.col(WRITE_VERSION_COLUMN) == store.version, F.col("action")
    ).otherwise("kept")
    return MERGED_LINES.read_versioned(store).select(
        *LINES.columns, current_action.alias("action")
    )


def update_roster_history(records: DataFrame, store: Store) -> DataFrame:
    """Apply delivered rosters to the SCD Type 2 history of each player's team and position, and return the history.

    A late-arriving delivery can split an existing version in two. The observations from every delivery are
    therefore retained and used to rebuild the versions of only the players in the new deliveries.
    """
    observation_key = ["player_id", "delivery_id"]
    incoming = decode(records, PLAYERS).select(
        *observation_key, "record_no", "team_id", "position"
    )
    new_observations = (
        get_latest_records(incoming, observation_key, "record_no")
        .filter(F.isnotnull("player_id"))
        .drop("record_no")
    )
    if ROSTER_OBSERVATIONS in store:
        new_observations = new_observations.join(
            store.read(ROSTER_OBSERVATIONS), observation_key, "left_anti"
        )
    with store.publishing() as txn:
        affected_players = (
            txn.append_batch(ROSTER_OBSERVATIONS, new_observations)
            .select("player_id")
            .distinct()
        )
        observations = lookup_join(
            txn.read(ROSTER_OBSERVATIONS), affected_players, ["player_id"], "left_semi"
        )
        ROSTER_HISTORY.upsert(txn, _build_roster_versions(observations))
    return ROSTER_HISTORY.read(store)


def _build_roster_versions(observations: DataFrame) -> DataFrame:
    version_columns = ["player_id", "version_no", "team_id", "position"]
    versions = (
        running(
            observations,
            ["player_id"],
            ["delivery_id"],
            version_no=run_number("team_id", "position"),
        )
        .groupBy(*version_columns)
        .agg(
            F.min("delivery_id").alias("from_delivery"),
            F.count("*").alias("deliveries"),
        )
    )
    version_ends = versions.select(
        "player_id",
        (F.col("version_no") - 1).alias("version_no"),
        F.col("from_delivery").alias("to_delivery"),
    )
    history = versions.join(version_ends, list(ROSTER_HISTORY.key), "left")
    return history.select(
        *version_columns, "from_delivery", "to_delivery", "deliveries"
    )


def add_season_to_summary(
    season: str, lines: DataFrame, players: DataFrame, teams: DataFrame, store: Store
) -> None:
    """Append cumulative team totals through `season`, using only the previous totals and that season's `lines`."""
    processed_seasons = store.notes.get("summarised_seasons", [])
    if season in processed_seasons:
        return
    if processed_seasons and season < processed_seasons[-1]:
        raise ValueError(
            f"season {season} comes too late: the summary already runs through {processed_seasons[-1]}"
        )

    totals = team_totals(lines, players, teams).select(
        "team_id", *TOTAL_COLUMNS, F.lit(True).alias("played")
    )
    if processed_seasons:
        previous_totals = store.read(TEAM_TOTALS, store.folders(TEAM_TOTALS)[-1:])
        totals = totals.unionByName(
            previous_totals.drop("through_season").withColumn("played", F.lit(False))
        )
    cumulative_totals = totals.groupBy("team_id").agg(
        *build_rollup_aggregates(), F.bool_or("played").alias("played")
    )
    with store.publishing() as txn:
        txn.append(
            TEAM_TOTALS, cumulative_totals.withColumn("through_season", F.lit(season))
        )
        txn.notes["summarised_seasons"] = [*processed_seasons, season]


def refresh_summary(
    lines: DataFrame,
    games: DataFrame,
    players: DataFrame,
    teams: DataFrame,
    store: Store,
) -> DataFrame:
    """Add unprocessed seasons to the stored summary in order, and return the cumulative summary as of each season."""
    new_games = games.filter(
        F.isnotnull("season")
        & ~F.col("season").isin(store.notes.get("summarised_seasons", []))
    )
    seasons = sorted(
        row.season for row in new_games.select("season").distinct().collect()
    )
    if seasons:
        # Lines have no season column, so partition them by season once and read one partition per iteration.
        indexed_games = new_games.withColumn(
            "turn", F.array_position(F.lit(seasons), F.col("season"))
        )
        partitioned_lines = materialize(
            join_game_columns(lines, indexed_games, "turn").select(
                "player_id", *SUMMED_COLUMNS, "turn"
            ),
            partition_by="turn",
        )
        for season_idx, season in enumerate(seasons, start=1):
            add_season_to_summary(
                season,
                partitioned_lines.filter(partitioned_lines.turn == season_idx),
                players,
                teams,
                store,
            )

    if TEAM_TOTALS in store:
        totals = store.read(TEAM_TOTALS)
        played_seasons = totals.filter("played").select("through_season").distinct()
        totals = lookup_join(totals, played_seasons, ["through_season"], "left_semi")
    else:
        totals = (
            team_totals(lines, players, teams)
            .withColumn("through_season", F.lit(""))
            .limit(0)
        )
    return totals.select(
        "through_season",
        "team_id",
        "lines",
        *(
            average_from_totals(column).alias(f"average_{column}")
            for column in AVERAGED_COLUMNS
        ),
        field_goal_pct().alias("field_goal_pct"),
    )
