"""Join the traditional and advanced box-score streams by arrival time.

Spark's stream-stream outer join needs a watermark, which drops late rows and delays the last unmatched ones.
This job persists both streams' rows instead, publishes a stat line as unmatched immediately, and updates it when its
advanced row arrives. Each micro-batch reads back only the history for its own players, near its own arrival times.
"""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from courtside.functions.arithmetic import count_or_zero, microseconds
from courtside.functions.logic import all_not_null
from courtside.ingest.box_scores import (
    ADVANCED,
    normalize_v3,
    is_played_row,
    is_player_row,
)
from courtside.operators.joins import lookup_join
from courtside.operators.ranges import compute_covering_ranges, in_ranges
from courtside.operators.ranking import get_latest_records
from courtside.operators.sequences import preceding_max, running
from courtside.sources.keyed_table import KeyedTable
from courtside.sources.scratch import materialize, materialize_partitions
from courtside.sources.store import Draft
from courtside.streaming.runner import publish_batches

MATCHED_LINES = KeyedTable("matched_lines", ("api_game_id", "row_ordinal"))
_ARRIVALS_TABLE = "box_arrivals"
_ADVANCED_METRICS = ("usage_rate", "offensive_rating")
_GAME_PLAYER_KEY = ["api_game_id", "player_id"]
_PAIR, _SEVERAL = "pair", "several"


def match_advanced_rows(
    traditional: DataFrame,
    advanced: DataFrame,
    root: str,
    within: datetime.timedelta = datetime.timedelta(hours=24),
) -> DataStreamWriter:
    """Build a stream writer that upserts every played V3 row into `MATCHED_LINES`.

    Each row is joined to the player's last advanced row (by ordinal) that arrived at most `within` before or after it.
    """
    tolerance_us = within // datetime.timedelta(microseconds=1)
    arrival_time = microseconds(F.col("landed_at")).alias("landed")
    stat_line = F.struct("row_ordinal", count_or_zero(F.col("points")).alias("points"))
    metrics = F.struct(
        "row_ordinal", *(F.zeroifnull(name).alias(name) for name in _ADVANCED_METRICS)
    )
    lines_df = (
        normalize_v3(traditional)
        .filter(is_played_row())
        .select(*_GAME_PLAYER_KEY, arrival_time, stat_line.alias("line"))
    )
    metrics_df = (
        normalize_v3(advanced)
        .filter(is_player_row(ADVANCED))
        .select(*_GAME_PLAYER_KEY, arrival_time, metrics.alias("figures"))
    )

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        arrivals_df = draft.append_batch(
            _ARRIVALS_TABLE,
            _sort_by_arrival_time(batch_df),
            condense=_sort_by_arrival_time,
        )
        if previous_folders := draft.folders(_ARRIVALS_TABLE)[:-1]:
            arrivals_df = arrivals_df.unionByName(
                materialize(
                    _find_affected_rows(
                        draft.read(_ARRIVALS_TABLE, previous_folders),
                        arrivals_df,
                        tolerance_us,
                    )
                )
            )
        MATCHED_LINES.upsert(draft, _match_within_window(arrivals_df, tolerance_us))

    return publish_batches(
        lines_df.unionByName(metrics_df, allowMissingColumns=True), root, process_batch
    )


def _sort_by_arrival_time(arrivals: DataFrame) -> DataFrame:
    return arrivals.sortWithinPartitions("landed")


def _find_affected_rows(
    history_df: DataFrame, batch_df: DataFrame, tolerance_us: int
) -> DataFrame:
    """Return stored stat lines within tolerance of the batch, and stored advanced rows within tolerance of such lines.

    The history is sorted by arrival time, so the scan can skip the gaps between the batch's arrival time ranges.
    """
    arrival_ranges = compute_covering_ranges(batch_df, "landed")
    nearby_df = history_df.filter(in_ranges("landed", arrival_ranges, 2 * tolerance_us))
    required_df = nearby_df.filter(
        F.isnull("line") | in_ranges("landed", arrival_ranges, tolerance_us)
    )
    return lookup_join(
        required_df,
        batch_df.select(*_GAME_PLAYER_KEY).distinct(),
        _GAME_PLAYER_KEY,
        "left_semi",
    )


def _match_within_window(arrivals_df: DataFrame, tolerance_us: int) -> DataFrame:
    """Match each stat line to the player's last advanced row (by ordinal) within the time tolerance.

    A player usually has one row from each stream per game, which takes a single comparison. Only the rows of players
    with duplicates or corrections need to be sorted by time.
    """
    players_by_kind = materialize_partitions(
        _group_by_game_and_player(arrivals_df), "kind", [_PAIR, _SEVERAL]
    )
    timestamped_df = arrivals_df.filter(F.isnotnull("landed"))
    multi_row_df = lookup_join(
        timestamped_df,
        players_by_kind[_SEVERAL].select(*_GAME_PLAYER_KEY),
        _GAME_PLAYER_KEY,
        "left_semi",
    ).distinct()
    candidates_df = _match_single_pairs(
        players_by_kind[_PAIR], tolerance_us
    ).unionByName(_find_match_candidates(multi_row_df, tolerance_us))
    latest_df = get_latest_records(
        candidates_df, MATCHED_LINES.key, "figures.row_ordinal"
    )
    return latest_df.select(
        *MATCHED_LINES.key,
        "player_id",
        "points",
        F.isnotnull("figures").alias("matched"),
        *(f"figures.{metric}" for metric in _ADVANCED_METRICS),
    )


def _group_by_game_and_player(arrivals_df: DataFrame) -> DataFrame:
    """Aggregate to one row per game and player.

    When `kind` is `_PAIR`, the row holds the player's only stat line and only advanced row, with nulls if one is missing.
    """
    players_df = (
        arrivals_df.filter(all_not_null(*_GAME_PLAYER_KEY))
        .groupBy(*_GAME_PLAYER_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.max("line.row_ordinal").alias("row_ordinal"),
            F.max("line.points").alias("points"),
            F.max(F.when(F.isnotnull("line"), F.col("landed"))).alias("landed"),
            F.max("figures.row_ordinal").alias("advanced_ordinal"),
            *(F.max(f"figures.{metric}").alias(metric) for metric in _ADVANCED_METRICS),
            F.max(F.when(F.isnull("line"), F.col("landed"))).alias("advanced_landed"),
        )
    )
    stream_count = F.isnotnull("row_ordinal").cast("int") + F.isnotnull(
        "advanced_ordinal"
    ).cast("int")
    return players_df.withColumn(
        "kind", F.when(F.col("row_count") == stream_count, _PAIR).otherwise(_SEVERAL)
    ).drop("row_count")


def _match_single_pairs(pairs_df: DataFrame, tolerance_us: int) -> DataFrame:
    """Return each pair's stat line, with its advanced metrics if they arrived within the time tolerance."""
    within_tolerance = F.col("advanced_landed").between(
        F.col("landed") - tolerance_us, F.col("landed") + tolerance_us
    )
    metrics = F.when(
        within_tolerance,
        F.struct(F.col("advanced_ordinal").alias("row_ordinal"), *_ADVANCED_METRICS),
    )
    return pairs_df.filter(F.isnotnull("landed")).select(
        *_GAME_PLAYER_KEY, "row_ordinal", "points", metrics.alias("figures")
    )


def _find_match_candidates(arrivals_df: DataFrame, tolerance_us: int) -> DataFrame:
    """Return two match candidates per stat line, regardless of how many rows the player has in the game.

    Time is split into buckets as wide as a line's match window. Each window then spans the end of one bucket and the
    start of the next, so a backward running maximum over the first and a forward one over the second cover it.
    """
    is_line = F.isnotnull("line")

    def build_scan_key(direction: int) -> Column:
        scan_time = F.when(
            is_line, F.col("landed") + direction * tolerance_us
        ).otherwise(F.col("landed"))
        bucket_start = scan_time - F.pmod(scan_time, F.lit(2 * tolerance_us))
        return F.struct(
            F.lit(direction).alias("direction"),
            bucket_start.alias("block"),
            (direction * scan_time).alias("turn"),
        )

    running_max_df = running(
        arrivals_df.select(
            *_GAME_PLAYER_KEY,
            "line",
            "figures",
            F.inline(F.array(build_scan_key(-1), build_scan_key(1))),
        ),
        [*_GAME_PLAYER_KEY, "direction", "block"],
        ["turn", "line.row_ordinal", "figures.row_ordinal"],
        best=preceding_max("figures"),
    )
    return running_max_df.filter(is_line).select(
        *_GAME_PLAYER_KEY, "line.*", F.col("best").alias("figures")
    )
