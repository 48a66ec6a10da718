"""Data quality queries over a folder of tables."""

from pyspark.sql import DataFrame, SparkSession

from courtside.ingest.box_scores import union_layouts
from courtside.quality import checks, feeds
from courtside.quality.profile import profile_columns
from courtside.schema import (
    BOX_V2,
    BOX_V3,
    CSV_RECORDS,
    GAME_LOG,
    GAMES,
    INJURIES,
    LINES,
    PLAYERS,
    SEASON_METRICS,
    TEAMS,
)
from courtside.sources.tables import read_league, read_table, read_tables


def league_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return null counts, distinct counts and unrounded statistics for the columns of the six league tables."""
    return profile_columns(read_league(spark, folder))


def check_required(spark: SparkSession, folder: str) -> DataFrame:
    """Find missing required values in the league tables."""
    return checks.find_missing_values(read_league(spark, folder))


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find null and duplicate primary keys, distinguishing exact duplicates from conflicting rows."""
    return checks.find_primary_key_violations(read_league(spark, folder))


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate team abbreviations, player-game keys and player-season keys."""
    return checks.find_unique_key_violations(
        read_league(spark, folder, [TEAMS, LINES, SEASON_METRICS])
    )


def check_value_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Find invalid conferences and injury statuses, and games with the same home and away team."""
    return checks.find_invalid_values(
        read_league(spark, folder, [TEAMS, GAMES, INJURIES])
    )


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find foreign keys with no matching parent row."""
    return checks.find_foreign_key_violations(read_league(spark, folder))


def check_types(spark: SparkSession, folder: str) -> DataFrame:
    """Find delivered CSV fields that do not match their declared type."""
    return checks.find_type_violations(read_table(spark, folder, CSV_RECORDS))


def check_line_arithmetic(spark: SparkSession, folder: str) -> DataFrame:
    """Find stat lines with impossible or inconsistent values."""
    return checks.find_inconsistent_lines(read_table(spark, folder, LINES))


def namesake_players(spark: SparkSession, folder: str) -> DataFrame:
    """Find players with the same name and flag likely duplicate records."""
    return checks.namesakes(read_table(spark, folder, PLAYERS))


def feed_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report feed coverage per game, to explain what an import skips."""
    game_log, box_v3, box_v2 = read_tables(spark, folder, GAME_LOG, BOX_V3, BOX_V2)
    return feeds.compute_feed_coverage(game_log, union_layouts(box_v3, box_v2))


def layout_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """Find stats that differ between the v2 and v3 box score layouts."""
    return feeds.find_box_score_mismatches(
        union_layouts(*read_tables(spark, folder, BOX_V3, BOX_V2))
    )


def score_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile game log scores against box score point totals."""
    game_log, box_v3, box_v2 = read_tables(spark, folder, GAME_LOG, BOX_V3, BOX_V2)
    return feeds.reconcile_scores(game_log, union_layouts(box_v3, box_v2))
