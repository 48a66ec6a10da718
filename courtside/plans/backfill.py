"""Backfill games and lines for every season in the raw data, committing one version per season."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.ingest.games import build_games, filter_regular_season
from courtside.ingest.season import get_season_rows, build_unnumbered_lines
from courtside.operators.frames import create_small_dataframe
from courtside.sources.store import Store

SEASON_GAMES = "season_games"
SEASON_LINES = "season_lines"
_COMPLETED_SEASONS_KEY = "complete_seasons"


def backfill(
    game_log: DataFrame,
    box_scores: DataFrame,
    store: Store,
    max_seasons: int | None = None,
) -> list[str]:
    """Load pending seasons, oldest first, and return their labels.

    A season's games, lines and completion marker are committed atomically. After an interruption, the next
    run therefore reprocesses the partially written season and skips the completed ones.
    """
    available_seasons = {
        row.season
        for row in filter_regular_season(game_log).select("season").distinct().collect()
    }
    pending_seasons = sorted(
        available_seasons - set(store.notes.get(_COMPLETED_SEASONS_KEY, []))
    )[:max_seasons]
    for season in pending_seasons:
        with store.publishing() as txn:
            games = txn.append(SEASON_GAMES, build_games(game_log, season))
            lines = build_unnumbered_lines(get_season_rows(games, box_scores)).drop(
                "age"
            )
            txn.append(SEASON_LINES, lines.withColumn("season", F.lit(season)))
            txn.notes.setdefault(_COMPLETED_SEASONS_KEY, []).append(season)
    return pending_seasons


def summarize_backfilled_seasons(store: Store) -> DataFrame:
    """Return game, line and distinct player counts and total points for each stored season that has games."""
    if SEASON_GAMES not in store:
        return create_small_dataframe(
            store.spark,
            [],
            "season string, games bigint, lines bigint, players bigint, points bigint",
        )
    game_counts = (
        store.read(SEASON_GAMES).groupBy("season").agg(F.count("*").alias("games"))
    )
    lines_by_season = store.read(SEASON_LINES).groupBy("season")
    line_stats = lines_by_season.agg(
        F.count("*").alias("lines"),
        F.count_distinct("player_id").alias("players"),
        F.sum("points").alias("points"),
    )
    return game_counts.join(line_stats, "season", "left").fillna(0)
