"""Import one season from the landed feeds into the six league tables."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.ingest.box_scores import (
    ADVANCED,
    TRADITIONAL,
    union_layouts,
    is_played_row,
)
from courtside.ingest.games import build_games, get_latest_games, filter_regular_season
from courtside.ingest.season import (
    build_lines,
    build_metrics,
    build_players,
    filter_injuries_by_players,
    get_season_rows,
)
from courtside.ingest.teams import build_teams, build_major_league_alignment
from courtside.operators.frames import create_small_dataframe, union_all
from courtside.operators.joins import lookup_join
from courtside.plans.loading import (
    LOAD_REPORT,
    QUARANTINE,
    create_empty_league,
    load_valid_rows,
    load_all_or_nothing,
    get_rejected_rows,
    union_with_table_name,
    count_rows_by_table,
    with_headline_reports,
)
from courtside.quality.rules import TYPE_RULE
from courtside.quality.screening import (
    deduplicate_reject_conflicts,
    deduplicate_keep_first,
    validate_rows,
)
from courtside.schema import (
    BOX_V2,
    BOX_V3,
    FEED_RESPONSES,
    GAME_LOG,
    GAMES,
    INJURIES,
    LINES,
    METRICS,
    PLAYER_PROFILES,
    PLAYERS,
    SEASON_METRICS,
    TEAM_DIRECTORY,
    TEAMS,
    LeagueTable,
    Table,
)
from courtside.session import run_concurrently
from courtside.sources.csv_files import FAILED_FIELDS
from courtside.sources.responses import (
    FEED_TABLES,
    extract_feed_rows,
    classify_responses,
)
from courtside.sources.scratch import materialize
from courtside.sources.store import Store
from courtside.sources.tables import (
    League,
    for_each_table,
    has_table,
    read_table,
    read_table_permissive,
    read_stored_league,
)

# Reasons to reject a season that are not caused by any single row.
NO_GAMES = "no_games"
NO_BOX_SCORE = "no_box_score"


@dataclass(frozen=True)
class Feeds:
    """Import inputs. Without `injuries`, that table is empty; without `profiles`, player heights and weights are null.

    `mistyped` maps each CSV feed to its records with a field that failed to parse. These are excluded from the feed.
    """

    directory: DataFrame
    alignment: DataFrame
    game_log: DataFrame
    box: DataFrame
    injuries: DataFrame | None = None
    profiles: DataFrame | None = None
    mistyped: Mapping[Table, DataFrame] = field(default_factory=dict)


@dataclass(frozen=True)
class BuiltSeason:
    """The six league tables before validation, and the box-score rows for their games.

    `unreadable` holds the mistyped records that the season would have used. Each counts as an invalid row of its
    `table_name`, and `row` describes its source location and the fields that failed to parse.
    """

    league: League
    box_rows: DataFrame
    unreadable: DataFrame


def load_feeds(
    spark: SparkSession, folder: str, injuries: bool = True, profiles: bool = True
) -> Feeds:
    """Load a folder's feed tables. Team alignment comes from its teams table, falling back to the major league's."""
    tables = [*FEED_TABLES, *[INJURIES] * injuries, *[PLAYER_PROFILES] * profiles]
    read_results = dict(
        zip(
            tables,
            run_concurrently(
                spark, lambda table: read_table_permissive(spark, folder, table), tables
            ),
        )
    )
    valid_dfs = {table: df for table, (df, _) in read_results.items()}
    return Feeds(
        valid_dfs[TEAM_DIRECTORY],
        _read_team_alignment(spark, folder),
        valid_dfs[GAME_LOG],
        union_layouts(valid_dfs[BOX_V3], valid_dfs[BOX_V2]),
        valid_dfs.get(INJURIES),
        valid_dfs.get(PLAYER_PROFILES),
        {
            table: mistyped_df
            for table, (_, mistyped_df) in read_results.items()
            if mistyped_df is not None
        },
    )


def load_response_feeds(spark: SparkSession, folder: str) -> Feeds:
    """Load feeds like `load_feeds`, but from the folder's raw `feed_responses` and without injuries or profiles."""
    classified_df = classify_responses(read_table(spark, folder, FEED_RESPONSES))
    directory, game_log, *box_scores = run_concurrently(
        spark,
        lambda table: materialize(extract_feed_rows(classified_df, table)),
        FEED_TABLES,
    )
    return Feeds(
        directory,
        _read_team_alignment(spark, folder),
        game_log,
        union_layouts(*box_scores),
    )


def build_season(
    feeds: Feeds, season: str, max_games: int | None = None
) -> BuiltSeason:
    """Build the league tables for a full season, or for its latest `max_games` games."""
    spark = feeds.game_log.sparkSession
    games = build_games(feeds.game_log, season)
    games = materialize(
        games if max_games is None else get_latest_games(games, max_games)
    )
    box_rows = get_season_rows(games, feeds.box)
    # Players and stat lines share these rows, so materialize them to filter the multi-season feeds only once.
    played_rows = materialize(box_rows.filter(is_played_row()).drop(*METRICS))
    builders = {
        TEAMS: lambda: materialize(build_teams(feeds.directory, feeds.alignment)),
        PLAYERS: lambda: materialize(build_players(played_rows, feeds.profiles)),
        GAMES: lambda: games.select(*GAMES.columns),
        LINES: lambda: build_lines(played_rows),
        SEASON_METRICS: lambda: build_metrics(box_rows, season),
    }
    built_tables = for_each_table(
        spark, lambda table: builders[table](), list(builders)
    )
    injuries = (
        create_small_dataframe(spark, [], INJURIES.schema)
        if feeds.injuries is None
        else feeds.injuries
    )
    players = built_tables[PLAYERS.name]
    mistyped_dfs = [
        create_small_dataframe(spark, [], "table_name string, row string"),
        *_find_mistyped_records(feeds, season, games, players),
    ]
    return BuiltSeason(
        {**built_tables, INJURIES.name: filter_injuries_by_players(players, injuries)},
        box_rows,
        union_all(mistyped_dfs),
    )


def import_all_or_nothing(
    built_season: BuiltSeason, store: Store, need_box_scores: bool = False
) -> DataFrame:
    """Publish a built season if it has at least one game and passes validation, and return the load report.

    With `need_box_scores`, the season is also rejected if any game is missing from either box-score feed.
    """
    games = built_season.league[GAMES.name]

    def build_violation_columns(rule: str, row_id: Column) -> list[Column]:
        values = {
            "table_name": GAMES.name,
            "row_id": row_id,
            "rule": rule,
            "first_of_row": False,
            "row": None,
        }
        return [F.lit(value).alias(name) for name, value in values.items()]

    extra_violations = [
        built_season.unreadable.withColumns(
            {
                "row_id": F.lit(None),
                "rule": F.lit(TYPE_RULE),
                "first_of_row": F.lit(True),
            }
        ),
        games.groupBy()
        .count()
        .filter("count = 0")
        .select(*build_violation_columns(NO_GAMES, F.lit(None))),
    ]
    if need_box_scores:
        has_both_feeds = F.bool_or(F.col("feed") == TRADITIONAL) & F.bool_or(
            F.col("feed") == ADVANCED
        )
        complete_games = (
            built_season.box_rows.groupBy("game_id")
            .agg(has_both_feeds.alias("covered"))
            .filter("covered")
        )
        incomplete_games = games.join(complete_games, "game_id", "left_anti")
        extra_violations.append(
            incomplete_games.select(
                *build_violation_columns(NO_BOX_SCORE, F.col("game_id"))
            )
        )
    return load_all_or_nothing(built_season.league, store, union_all(extra_violations))


def import_and_report(
    feeds: Feeds, season: str, max_games: int | None, store: Store
) -> DataFrame:
    """Import all-or-nothing, requiring complete box scores; return load counts and, if published, headline reports."""
    report = import_all_or_nothing(
        build_season(feeds, season, max_games), store, need_box_scores=True
    )
    loaded_league = (
        read_stored_league(store)
        if report.first().published
        else create_empty_league(store.spark)
    )
    return with_headline_reports(report.drop("published"), loaded_league)


def import_with_quarantine(built_season: BuiltSeason, store: Store) -> DataFrame:
    """Publish a built season's valid rows, quarantine the rest with a rejection reason and return the load report.

    Loaded rows keep their ids and values. If a player has two stat lines for a game, the later one is loaded as a
    correction. Other conflicting rows with the same key are all rejected, since the correct one cannot be determined.
    """

    def validate_and_deduplicate(table: LeagueTable, parents: League) -> DataFrame:
        validated_df = validate_rows(table, built_season.league[table.name], parents)
        if table is not LINES:
            return deduplicate_reject_conflicts(table, validated_df)
        return deduplicate_keep_first(
            table, materialize(validated_df), -F.col("stat_id")
        ).withColumn("copies", F.lit(1))

    mistyped_df = built_season.unreadable.withColumns(
        {"reason": F.lit(TYPE_RULE), "copies": F.lit(1), "row_id": F.lit(None)}
    )
    with store.publishing() as draft:
        outcomes = load_valid_rows(draft, validate_and_deduplicate)
        counts = count_rows_by_table(
            rows_rejected=draft.replace(
                QUARANTINE, get_rejected_rows(outcomes).unionByName(mistyped_df)
            ),
            rows_loaded=union_with_table_name(read_stored_league(draft)),
        )
        rows_built = (counts.rows_rejected + counts.rows_loaded).alias("rows_built")
        return draft.replace(
            LOAD_REPORT,
            counts.select("table_name", rows_built, "rows_rejected", "rows_loaded"),
        )


def _read_team_alignment(spark: SparkSession, folder: str) -> DataFrame:
    return (
        read_table(spark, folder, TEAMS)
        if has_table(spark, folder, TEAMS)
        else build_major_league_alignment(spark)
    )


def _find_mistyped_records(
    feeds: Feeds, season: str, games: DataFrame, players: DataFrame
) -> Iterator[DataFrame]:
    """Yield each feed's mistyped records that belong, or may belong, to the season, its games or its players."""
    for feed, records in feeds.mistyped.items():
        if feed is TEAM_DIRECTORY:
            target_table = TEAMS.name
        elif feed is GAME_LOG:
            target_table = GAMES.name
            records = filter_regular_season(records).filter(records.season == season)
        elif feed in (BOX_V3, BOX_V2):
            target_table = F.when(records.feed == TRADITIONAL, LINES.name).when(
                records.feed == ADVANCED, SEASON_METRICS.name
            )
            game_records = lookup_join(
                records, games.select("api_game_id"), ["api_game_id"], "left_semi"
            )
            records = game_records.filter(F.isnotnull(target_table))
        else:
            target_table = INJURIES.name if feed is INJURIES else PLAYERS.name
            player_records = lookup_join(
                records, players.select("player_id"), ["player_id"], "left_semi"
            )
            records = player_records.union(records.filter(F.isnull("player_id")))
        error_details = F.to_json(
            F.struct("file", "record_no", "record_text", FAILED_FIELDS)
        )
        yield records.select(
            F.lit(target_table).alias("table_name"), error_details.alias("row")
        )
