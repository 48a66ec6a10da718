"""Sorted copies of the Parquet tables that serve the same purpose as database indexes.

Each file in a layout covers its own key range, so filters on those keys can skip files using min/max
statistics. The layouts are read by `courtside.plans.lookups`.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.frames import union_all
from courtside.schema import (
    GAMES,
    INJURIES,
    LINES,
    PLAYERS,
    SEASON_METRICS,
    LeagueTable,
)
from courtside.session import run_concurrently
from courtside.sources.store import Snapshot, Store
from courtside.sources.tables import League

_SOURCE_VERSION_KEY = "copied_from"


@dataclass(frozen=True)
class Layout:
    name: str
    table: LeagueTable
    keys: tuple[str, ...]
    descending: bool = False

    def arrange(self, df: DataFrame) -> DataFrame:
        order_by = [F.desc(key) if self.descending else F.asc(key) for key in self.keys]
        # Mitigate skew: the primary key spreads a hot key across files, and the input partition id spreads duplicates.
        partitioned = df.withColumn("_split", F.spark_partition_id())
        partitioned = partitioned.repartitionByRange(
            *order_by, self.table.primary_key, "_split"
        )
        return partitioned.drop("_split").sortWithinPartitions(*order_by)

    def is_current(self, snapshot: Snapshot) -> bool:
        """Return whether the layout exists and its source table, if in the same store, has not been written since."""
        return self.name in snapshot and snapshot.notes.get(
            _SOURCE_VERSION_KEY, {}
        ).get(self.name) == self.origin(snapshot)

    def origin(self, snapshot: Snapshot) -> list[str]:
        return [
            folder.removeprefix(snapshot.root)
            for folder in snapshot.folders(self.table.name)
        ]

    def read(self, snapshot: Snapshot) -> DataFrame:
        if not self.is_current(snapshot):
            raise LookupError(
                f"{snapshot.root} has no current copy {self.name!r}; run clustered_write"
            )
        return snapshot.read(self.name)


PLAYERS_BY_TEAM = Layout("players_by_team", PLAYERS, ("team_id",))
GAMES_BY_DATE = Layout("games_by_date", GAMES, ("game_date",))
LINES_BY_PLAYER = Layout("lines_by_player", LINES, ("player_id", "game_id"))
LINES_BY_POINTS = Layout("lines_by_points", LINES, ("points",), descending=True)
INJURIES_BY_STATUS = Layout("injuries_by_status", INJURIES, ("status", "report_date"))
METRICS_BY_RATING = Layout(
    "metrics_by_rating", SEASON_METRICS, ("offensive_rating",), descending=True
)
LAYOUTS = (
    PLAYERS_BY_TEAM,
    GAMES_BY_DATE,
    LINES_BY_PLAYER,
    LINES_BY_POINTS,
    INJURIES_BY_STATUS,
    METRICS_BY_RATING,
)


def write_layouts(league: League, store: Store) -> DataFrame:
    """Publish all layouts and return each one's row count and the null and distinct counts of its first sort key."""
    with store.publishing() as txn:
        run_concurrently(
            store.spark,
            lambda layout: txn.replace(
                layout.name, layout.arrange(league[layout.table.name])
            ),
            LAYOUTS,
        )
        txn.notes[_SOURCE_VERSION_KEY] = {
            layout.name: layout.origin(txn) for layout in LAYOUTS
        }

    def profile_layout(layout: Layout) -> DataFrame:
        key = layout.keys[0]
        key_counts = store.read(layout.name).groupBy(key).count()
        return key_counts.agg(
            F.lit(layout.name).alias("layout"),
            F.zeroifnull(F.sum("count")).alias("row_count"),
            F.zeroifnull(F.sum(F.when(F.isnull(key), F.col("count")))).alias(
                "null_keys"
            ),
            F.count(key).alias("distinct_keys"),
        )

    return union_all(map(profile_layout, LAYOUTS))
