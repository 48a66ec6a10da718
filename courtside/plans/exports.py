"""Exports for downstream consumers: CSV results and a self-contained sample of the league."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.joins import lookup_join
from courtside.operators.sequences import number_rows
from courtside.reports import league as reports
from courtside.reports import statistics
from courtside.schema import (
    GAMES,
    INJURIES,
    LEAGUE_TABLES,
    LINES,
    MEASURES,
    PLAYERS,
    SEASON_METRICS,
    TEAMS,
    LeagueTable,
)
from courtside.session import run_concurrently
from courtside.sources.csv_files import write_csv
from courtside.sources.csv_records import read_records
from courtside.sources.store import Store
from courtside.sources.tables import League, for_each_table


def export_csv(results: Mapping[str, DataFrame], store: Store) -> dict[str, str]:
    """Publish each result as a folder of CSV files, replacing any previous export, and return the output paths.

    Reading a sorted result's files in filename order preserves its row order.
    """
    with store.publishing() as txn:
        output_paths = {
            name: txn.add_folder(name, df.schema, txn.folders(name))
            for name, df in results.items()
        }
        run_concurrently(
            store.spark,
            lambda name: write_csv(results[name], output_paths[name]),
            list(results),
        )
    return output_paths


def export_analysis(league: League, store: Store) -> DataFrame:
    """Export the nine standard analysis reports and return the header and row count written for each."""
    teams, players, games, lines, injuries, metrics = (
        league[table.name] for table in LEAGUE_TABLES
    )
    rostered_lines = reports.get_rostered_player_lines(lines, players, teams)
    builders = {
        "roster": lambda: reports.roster(players, teams),
        "top_scoring": lambda: reports.top_scoring(lines, players, teams, games),
        "team_summary": lambda: reports.team_summary(lines, players, teams),
        "injury_report": lambda: reports.injury_report(injuries, players, teams),
        "game_results": lambda: reports.game_results(games, teams),
        "advanced_leaders": lambda: reports.advanced_leaders(metrics, players, teams),
        "stat_summary": lambda: statistics.describe(rostered_lines, MEASURES),
        "player_consistency": lambda: statistics.player_consistency(
            lines, players, teams
        ),
        "stat_correlations": lambda: statistics.correlation_matrix(
            rostered_lines, MEASURES
        ),
    }
    results = run_concurrently(
        store.spark, lambda name: builders[name](), list(builders)
    )
    output_paths = export_csv(dict(zip(builders, results)), store)

    report_name = F.regexp_extract("file", r"/(\w+)/[^/]+/[^/]+$", 1).alias("report")
    is_header = F.col("record_no") == 0
    records_by_report = read_records(store.spark, *output_paths.values()).groupBy(
        report_name
    )
    return records_by_report.agg(
        F.min(F.when(is_header, F.col("record_text"))).alias("header"),
        F.count_if(~is_header).alias("row_count"),
    )


def export_sample(
    league: League, store: Store, downsample_factor: int = 10, seed: int = 42
) -> DataFrame:
    """Publish a random sample of games, stratified by season, with all related rows, and return the sampled games.

    A season with `n` games contributes exactly `ceil(n / downsample_factor)`, taken in order of a seeded hash of
    the game id. Unlike `DataFrame.sample`, this does not depend on partitioning or row order.
    """
    games = league[GAMES.name]
    ranked = number_rows(
        games, [F.xxhash64(F.lit(seed), "game_id"), "game_id"], "draw", per=["season"]
    )
    with_season_counts = lookup_join(
        ranked, games.groupBy("season").count(), ["season"], match_nulls=True
    )
    sampled_games = with_season_counts.filter(
        (F.col("draw") - 1) * downsample_factor < F.col("count")
    ).select(*GAMES.columns)

    with store.publishing() as txn:

        def export_matching_rows(table: LeagueTable, ids: DataFrame) -> DataFrame:
            return txn.replace(
                table.name,
                lookup_join(
                    league[table.name], ids.distinct(), ids.columns, "left_semi"
                ),
            )

        exported_games = txn.replace(GAMES.name, sampled_games)
        lines = export_matching_rows(LINES, exported_games.select("game_id"))
        players = export_matching_rows(PLAYERS, lines.select("player_id"))
        game_team_ids = exported_games.select(
            F.explode(F.array("home_team_id", "away_team_id")).alias("team_id")
        )
        ids_by_table = {
            INJURIES: players.select("player_id"),
            SEASON_METRICS: players.select("player_id"),
            TEAMS: game_team_ids.union(players.select("team_id")),
        }
        for_each_table(
            store.spark,
            lambda table: export_matching_rows(table, ids_by_table[table]),
            list(ids_by_table),
        )

    with_line_counts = exported_games.join(
        lines.groupBy("game_id").count(), "game_id", "left"
    )
    return with_line_counts.select(
        "game_id", "season", F.zeroifnull("count").alias("lines")
    )
