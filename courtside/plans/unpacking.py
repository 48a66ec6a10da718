"""Unpack raw responses into the four feed tables that an import reads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.frames import columns_or_nulls, union_all
from courtside.schema import (
    BOX_V2,
    BOX_V3,
    COUNTING_STATS,
    GAME_LOG,
    METRICS,
    TEAM_DIRECTORY,
    V2_COLUMN_NAMES,
    V3_COLUMN_NAMES,
)
from courtside.session import run_concurrently
from courtside.sources.responses import (
    BROKEN,
    FEED_TABLES,
    UNPACKED,
    extract_feed_rows,
    classify_responses,
)
from courtside.sources.store import Store

MALFORMED_RESPONSES = "broken_responses"
UNUSED_RESPONSES = "unused_responses"

_OUTPUT_COLUMN_TYPES = {
    **dict.fromkeys(["response_id", "row_ordinal"], "bigint"),
    **dict.fromkeys(["endpoint", "outcome", "api_game_id"], "string"),
    "team_id": "bigint",
    **dict.fromkeys(["abbreviation", "full_name", "game_date", "matchup"], "string"),
    "player_id": "bigint",
    **dict.fromkeys(
        ["first_name", "last_name", "player_name", "position", "minutes_text"], "string"
    ),
    **dict.fromkeys([*COUNTING_STATS, *METRICS], "double"),
}
# Per feed table, maps output column names to source column names where they differ.
_FEED_COLUMN_MAPPINGS = {
    TEAM_DIRECTORY: {"team_id": "id"},
    GAME_LOG: {"points": "pts"},
    BOX_V3: {"player_id": "person_id", "last_name": "family_name", **V3_COLUMN_NAMES},
    BOX_V2: {"minutes_text": "min_text", **V2_COLUMN_NAMES},
}


def unpack_responses(responses: DataFrame, store: Store) -> None:
    """Publish the feed tables, the malformed responses (with body and reason) and a list of responses with no rows."""
    classified_df = classify_responses(responses)
    tables = {
        table.name: extract_feed_rows(classified_df, table) for table in FEED_TABLES
    } | {
        MALFORMED_RESPONSES: classified_df.filter(classified_df.kind == BROKEN).select(
            *responses.columns, "reason"
        ),
        UNUSED_RESPONSES: classified_df.filter(
            classified_df.outcome != UNPACKED
        ).select("response_id", "endpoint", "outcome"),
    }
    with store.publishing() as draft:
        run_concurrently(
            store.spark, lambda name: draft.replace(name, tables[name]), list(tables)
        )


def read_unpacked_rows(store: Store) -> DataFrame:
    """Return all stored feed rows with league column names, plus a placeholder (ordinal 0) per unused response."""
    feed_dfs = [
        store.read(table.name).withColumns(
            {"outcome": F.lit(UNPACKED)}
            | {name: F.col(mapping[name]) for name in mapping}
        )
        for table, mapping in _FEED_COLUMN_MAPPINGS.items()
    ]
    unused_df = store.read(UNUSED_RESPONSES).withColumn("row_ordinal", F.lit(0))
    return union_all(
        df.select(*columns_or_nulls(df, _OUTPUT_COLUMN_TYPES))
        for df in [*feed_dfs, unused_df]
    )
