"""Jobs that read from a `source` folder and write to a store at `destination`.

Without a destination, a job does a dry run, writing to scratch storage that lasts only as long as the session.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.ingest.box_scores import union_layouts
from courtside.ingest.games import (
    DEFAULT_GAME_LIMIT,
    DEFAULT_SEASON,
    MAIN_LEAGUE,
    REGULAR_SEASON,
)
from courtside.operators.frames import union_all
from courtside.plans import csv_loads, exports, incremental, layouts, lookups
from courtside.plans.archive import write_archive, read_archive_partition
from courtside.plans.audit import audit_league
from courtside.plans.backfill import backfill, summarize_backfilled_seasons
from courtside.plans.cleanup import clean_league
from courtside.plans.loading import QUARANTINE, with_headline_reports
from courtside.plans.season_import import (
    build_season,
    import_and_report,
    import_all_or_nothing,
    import_with_quarantine,
    load_feeds,
    load_response_feeds,
)
from courtside.plans.season_merge import merge_league, read_merge_results
from courtside.plans.unpacking import unpack_responses, read_unpacked_rows
from courtside.reports.league import build_headline_reports
from courtside.schema import (
    BOX_V2,
    BOX_V3,
    CSV_RECORDS,
    FEED_RESPONSES,
    GAME_LOG,
    GAMES,
    INJURIES,
    LINES,
    PLAYERS,
    SEASON_METRICS,
    TEAMS,
)
from courtside.sources.csv_files import FAILED_FIELDS, read_csv
from courtside.sources.deliveries import decode, read_delivery_folders
from courtside.sources.store import Store
from courtside.sources.tables import (
    read_league,
    read_table,
    read_tables,
    read_stored_league,
)


def csv_folder_load(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Rebuild the league from a folder of six CSV files (all-or-nothing) and return the load report."""
    return csv_loads.load_folder(source, Store(spark, destination))


def csv_folder_reports(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Load each `<delivery id>` CSV folder (all-or-nothing) and return its load counts and headline reports."""
    store = Store(spark, destination)
    records, deliveries = read_delivery_folders(spark, source)
    counts = csv_loads.rebuild_deliveries(records, store, deliveries).drop("accepted")
    return with_headline_reports(
        counts, read_stored_league(store), csv_loads.DELIVERY_KEY
    )


def csv_rebuild(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Rebuild the six league tables from each CSV delivery (all-or-nothing) and return the load report."""
    return csv_loads.rebuild_deliveries(
        read_table(spark, source, CSV_RECORDS), Store(spark, destination)
    )


def csv_rebuild_reports(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Rebuild from each CSV delivery, write the load report and return headline reports per accepted delivery."""
    store = Store(spark, destination)
    csv_loads.rebuild_deliveries(read_table(spark, source, CSV_RECORDS), store)
    return build_headline_reports(read_stored_league(store), csv_loads.DELIVERY_KEY)


def csv_load_quarantine(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Load the valid records of every CSV delivery and quarantine the rest with a rejection reason."""
    return csv_loads.quarantine_deliveries(
        read_table(spark, source, CSV_RECORDS), Store(spark, destination)
    )


def csv_read_stat_lines(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Write delivered box-score records as typed stat lines, each with a count of fields that failed to parse."""
    lines = decode(read_table(spark, source, CSV_RECORDS), LINES)
    failed_count = F.size(FAILED_FIELDS).cast("bigint").alias("failed_fields")
    with Store(spark, destination).publishing() as draft:
        return draft.replace(
            "delivered_lines",
            lines.select("delivery_id", "record_no", *LINES.columns, failed_count),
        )


def csv_read_injuries(spark: SparkSession, source: str) -> DataFrame:
    """Parse delivered injury records into typed rows, preserving their free-text fields."""
    reports = decode(read_table(spark, source, CSV_RECORDS), INJURIES)
    return reports.select("delivery_id", "record_no", *INJURIES.columns)


def csv_folder_round_trip(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Export the injuries as CSV for manual editing and return the rows read back from those files."""
    folders = exports.export_csv(
        {"injuries_csv": read_table(spark, source, INJURIES)}, Store(spark, destination)
    )
    return read_csv(spark, folders["injuries_csv"], INJURIES).select(*INJURIES.columns)


def import_season(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    season: str = DEFAULT_SEASON,
    max_games: int | None = None,
    injuries: bool = True,
    profiles: bool = True,
) -> DataFrame:
    """Import a season from the feeds and publish it only if it has at least one game and passes validation."""
    built_season = build_season(
        load_feeds(spark, source, injuries, profiles), season, max_games
    )
    return import_all_or_nothing(built_season, Store(spark, destination))


def import_season_quarantine(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    season: str = DEFAULT_SEASON,
    max_games: int | None = None,
    injuries: bool = True,
    profiles: bool = True,
) -> DataFrame:
    """Import a season from dirty feeds, publishing six consistent tables and quarantining the rejected rows."""
    built_season = build_season(
        load_feeds(spark, source, injuries, profiles), season, max_games
    )
    return import_with_quarantine(built_season, Store(spark, destination))


def import_season_reports(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    season: str = DEFAULT_SEASON,
    max_games: int | None = None,
    injuries: bool = True,
    profiles: bool = True,
) -> DataFrame:
    """Import a season with quarantine, write the load report and return headline reports for the stored tables."""
    store = Store(spark, destination)
    import_with_quarantine(
        build_season(load_feeds(spark, source, injuries, profiles), season, max_games),
        store,
    )
    return build_headline_reports(read_stored_league(store))


def ingest_feed_responses(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Parse raw JSON responses into the four feed tables, quarantine malformed ones and return per-response results."""
    store = Store(spark, destination)
    unpack_responses(read_table(spark, source, FEED_RESPONSES), store)
    return read_unpacked_rows(store)


def import_responses(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    season: str = DEFAULT_SEASON,
    max_games: int | None = DEFAULT_GAME_LIMIT,
) -> DataFrame:
    """Import a season's latest games from raw responses (all-or-nothing); return load counts and headline reports."""
    return import_and_report(
        load_response_feeds(spark, source), season, max_games, Store(spark, destination)
    )


def import_newest_games(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    season: str = DEFAULT_SEASON,
    max_games: int = DEFAULT_GAME_LIMIT,
) -> DataFrame:
    """Run `import_responses` for the latest games, so reports are available early, then for the full season."""
    feeds = load_response_feeds(spark, source)
    store = Store(spark, destination)
    run_reports = [
        import_and_report(feeds, season, limit, store).select(
            F.lit(run_name).alias("run"), "*"
        )
        for run_name, limit in (("newest", max_games), ("all", None))
    ]
    # These imports load no injuries, so the injury report columns would always be null.
    return union_all(run_reports).drop("status", "description", "expected_return")


def league_cleanup(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Publish the valid rows of the six league tables, quarantine the rest and return each row's outcome."""
    return clean_league(read_league(spark, source), Store(spark, destination))


def merge_imported_season(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    season: str = DEFAULT_SEASON,
    injuries: bool = True,
    profiles: bool = True,
) -> DataFrame:
    """Upsert a season from the feeds into the destination league and return every stored row with its merge action.

    If the destination has no league yet, it is first initialized with the valid rows of the source league.
    """
    store = Store(spark, destination)
    staging = Store(spark)
    if TEAMS.name not in store:
        clean_league(read_league(spark, source), store)
    import_with_quarantine(
        build_season(load_feeds(spark, source, injuries, profiles), season), staging
    )
    merge_league(read_stored_league(staging), store, set_aside=staging.read(QUARANTINE))
    return read_merge_results(store)


def import_backfill_restart(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Backfill games and stat lines in two runs: the first loads one season and the second resumes with the rest."""
    game_log, box_v3, box_v2 = read_tables(spark, source, GAME_LOG, BOX_V3, BOX_V2)
    box_scores = union_layouts(box_v3, box_v2)
    initial_store = Store(spark, destination)
    backfill(game_log, box_scores, initial_store, max_seasons=1)
    resumed_store = Store(spark, initial_store.root)
    backfill(game_log, box_scores, resumed_store)
    return summarize_backfilled_seasons(resumed_store)


def integrity_audit(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Audit the league tables against every rule, write the violations and return a scorecard."""
    return audit_league(read_league(spark, source), Store(spark, destination))


def analysis_export(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Run the standard analysis and export its nine results as CSV."""
    return exports.export_analysis(
        read_league(spark, source), Store(spark, destination)
    )


def sample_league(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    one_in: int = 10,
    seed: int = 42,
) -> DataFrame:
    """Export a deterministic sample of each season's games, with all related rows, for offline work."""
    return exports.export_sample(
        read_league(spark, source), Store(spark, destination), one_in, seed
    )


def archive_game_log(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    season: str = DEFAULT_SEASON,
) -> DataFrame:
    """Archive the game log as partitioned JSON and read back one regular season."""
    store = Store(spark, destination)
    write_archive(read_table(spark, source, GAME_LOG), store)
    return read_archive_partition(store, MAIN_LEAGUE, season, REGULAR_SEASON)


def clustered_write(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Write sorted layouts of the tables for the six common access patterns."""
    league = read_league(
        spark, source, [PLAYERS, GAMES, LINES, INJURIES, SEASON_METRICS]
    )
    return layouts.write_layouts(league, Store(spark, destination))


def clustered_reads(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    division: str = "Guests",
    games_from: date = date(2021, 1, 1),
    games_to: date = date(2021, 1, 31),
    status: str = "Out",
    report_year: int = 2021,
    top_lines: int = 5,
    top_ratings: int = 10,
) -> DataFrame:
    """Write the sorted layouts and run one query against each.

    The queries return the top-scoring stat lines, all stat lines for those scorers, a division's players, the games
    in a date range, a year's injury reports with a given status, and the top offensive ratings.
    """
    root = Store(spark, destination).root
    clustered_write(spark, source, root)
    store = Store(spark, root)
    top_scoring_lines = lookups.get_top_scoring_lines(store, top_lines)
    teams = read_table(spark, source, TEAMS).filter(F.col("division") == division)
    report_date_range = date(report_year, 1, 1), date(report_year, 12, 31)
    return lookups.union_lookup_results(
        {
            layouts.LINES_BY_POINTS: top_scoring_lines,
            layouts.LINES_BY_PLAYER: lookups.get_lines_by_player(
                store, top_scoring_lines
            ),
            layouts.PLAYERS_BY_TEAM: lookups.get_players_by_team(store, teams),
            layouts.GAMES_BY_DATE: lookups.get_games_between(
                store, games_from, games_to
            ),
            layouts.INJURIES_BY_STATUS: lookups.get_injuries_by_status(
                store, status, *report_date_range
            ),
            layouts.METRICS_BY_RATING: lookups.get_top_rated_seasons(
                store, top_ratings
            ),
        }
    )


def append_games(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Append newly delivered games to the stored games and return the full table."""
    games, teams, records = read_tables(spark, source, GAMES, TEAMS, CSV_RECORDS)
    store = Store(spark, destination)
    incremental.initialize_games(games, store)
    incremental.append_delivered_games(records, teams, store)
    return store.read(GAMES.name)


def upsert_stat_lines(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Upsert delivered stat lines and corrections into the stored lines and return the full table."""
    lines, records = read_tables(spark, source, LINES, CSV_RECORDS)
    store = Store(spark, destination)
    incremental.initialize_lines(lines, store)
    return incremental.upsert_delivered_lines(records, store)


def roster_history(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Track each player's team and position history across successive deliveries."""
    return incremental.update_roster_history(
        read_table(spark, source, CSV_RECORDS), Store(spark, destination)
    )


def refresh_team_summary(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored team summary by season."""
    tables = read_tables(spark, source, LINES, GAMES, PLAYERS, TEAMS)
    return incremental.refresh_summary(*tables, Store(spark, destination))
