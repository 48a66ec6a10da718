"""Key lookups, date range queries and top-N queries that use a store's sorted layouts for file skipping."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.frames import (
    columns_or_nulls,
    create_small_dataframe,
    union_all,
)
from courtside.operators.joins import lookup_join
from courtside.operators.ranges import compute_covering_ranges, in_ranges
from courtside.operators.ranking import get_top_n
from courtside.plans.layouts import (
    GAMES_BY_DATE,
    INJURIES_BY_STATUS,
    LINES_BY_PLAYER,
    LINES_BY_POINTS,
    METRICS_BY_RATING,
    PLAYERS_BY_TEAM,
    Layout,
)
from courtside.sources.filesystem import Folder
from courtside.sources.store import Store

# An iterable of ids, or a DataFrame containing the lookup key column.
Ids = Iterable[int] | DataFrame

_OUTPUT_COLUMN_TYPES = {
    **dict.fromkeys(["team_id", "player_id", "game_id"], "bigint"),
    **dict.fromkeys(["game_date", "report_date"], "date"),
    "points": "bigint",
    "offensive_rating": "double",
}


def get_players_by_team(store: Store, teams: Ids) -> DataFrame:
    return _read_by_ids(store, PLAYERS_BY_TEAM, teams)


def get_lines_by_player(store: Store, players: Ids) -> DataFrame:
    return _read_by_ids(store, LINES_BY_PLAYER, players)


def get_games_between(store: Store, start_date: date, end_date: date) -> DataFrame:
    return GAMES_BY_DATE.read(store).filter(
        F.col("game_date").between(start_date, end_date)
    )


def get_injuries_by_status(
    store: Store, status: str, start_date: date, end_date: date
) -> DataFrame:
    predicate = (F.col("status") == status) & F.col("report_date").between(
        start_date, end_date
    )
    return INJURIES_BY_STATUS.read(store).filter(predicate)


def get_top_scoring_lines(store: Store, limit: int) -> DataFrame:
    return _read_top_n(store, LINES_BY_POINTS, limit)


def get_top_rated_seasons(store: Store, limit: int) -> DataFrame:
    return _read_top_n(store, METRICS_BY_RATING, limit)


def union_lookup_results(results: dict[Layout, DataFrame]) -> DataFrame:
    """Union the results from several layouts into one DataFrame with `layout`, `row_id` and the main columns."""
    return union_all(
        df.select(
            F.lit(layout.name).alias("layout"),
            F.col(layout.table.primary_key).alias("row_id"),
            *columns_or_nulls(df, _OUTPUT_COLUMN_TYPES),
        )
        for layout, df in results.items()
    )


def _read_by_ids(store: Store, layout: Layout, ids: Ids) -> DataFrame:
    key = layout.keys[0]
    ids_df = (
        ids.select(key)
        if isinstance(ids, DataFrame)
        else create_small_dataframe(store.spark, zip(ids), f"{key} bigint")
    )
    candidates_df = layout.read(store).filter(
        in_ranges(key, compute_covering_ranges(ids_df, key))
    )
    return lookup_join(candidates_df, ids_df, [key], "left_semi")


def _read_top_n(store: Store, layout: Layout, limit: int) -> DataFrame:
    """Return the top `limit` rows of a descending layout with their rank in `place`, breaking ties by lowest id.

    The leading rows of the first file give a cutoff for the sort key, so only rows at or above it are read.
    """
    df, key, (folder,) = layout.read(store), layout.keys[0], store.folders(layout.name)
    head_df = store.read(
        layout.name, [f"{folder}/{Folder(store.spark, folder).names('part-*')[0]}"]
    ).limit(limit)
    cutoff = head_df.agg(F.when(F.count(key) == limit, F.min(key))).first()[0]
    return get_top_n(
        df if cutoff is None else df.filter(df[key] >= cutoff),
        [F.desc(key), layout.table.primary_key],
        limit,
    )
