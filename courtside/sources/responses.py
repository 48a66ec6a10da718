"""Parse raw JSON responses from the statistics API into typed feed tables, mapping API fields to columns.

Each body is an object with field names in `headers` and rows in `rowSet`. A single invalid value rejects the whole
response, so unparseable values are never coerced to null or zero.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.logic import (
    any_of,
    first_matching_condition_name,
    all_not_null,
)
from courtside.operators.frames import union_all
from courtside.operators.joins import lookup_join
from courtside.schema import (
    BOX_V2,
    BOX_V3,
    COUNTING_STATS,
    GAME_LOG,
    METRICS,
    TEAM_DIRECTORY,
    V2_COLUMN_NAMES,
    V3_COLUMN_NAMES,
    Table,
)
from courtside.sources.scratch import materialize

BROKEN = "broken"
SUPERSEDED = "superseded"
EMPTY = "empty"
UNPACKED = "unpacked"
FEED_TABLES = (TEAM_DIRECTORY, GAME_LOG, BOX_V3, BOX_V2)

# API field names for each counting stat and metric in V3 and V2 responses.
_API_FIELD_NAMES = {
    "points": ("points", "PTS"),
    "rebounds": ("reboundsTotal", "REB"),
    "assists": ("assists", "AST"),
    "steals": ("steals", "STL"),
    "blocks": ("blocks", "BLK"),
    "turnovers": ("turnovers", "TO"),
    "field_goals_made": ("fieldGoalsMade", "FGM"),
    "field_goals_attempted": ("fieldGoalsAttempted", "FGA"),
    "three_points_made": ("threePointersMade", "FG3M"),
    "three_points_attempted": ("threePointersAttempted", "FG3A"),
    "free_throws_made": ("freeThrowsMade", "FTM"),
    "free_throws_attempted": ("freeThrowsAttempted", "FTA"),
    "usage_rate": ("usagePercentage", "USG_PCT"),
    "true_shooting_pct": ("trueShootingPercentage", "TS_PCT"),
    "player_efficiency_rating": ("PIE", "PIE"),
    "offensive_rating": ("offensiveRating", "OFF_RATING"),
    "defensive_rating": ("defensiveRating", "DEF_RATING"),
}
_OPTIONAL_FIELDS = [name for metric in METRICS for name in _API_FIELD_NAMES[metric]]
_LOG_REQUEST = ("league_id", "season", "season_type")
_BOX_REQUEST = ("api_game_id",)


@dataclass(frozen=True)
class Endpoint:
    """An endpoint's target feed table, field-to-column mapping and request parameter columns."""

    table: Table
    columns: Mapping[str, str]
    request: tuple[str, ...] = ()


def _build_v3_endpoint(stats: tuple[str, ...], **extra_columns: str) -> Endpoint:
    columns = {_API_FIELD_NAMES[stat][0]: V3_COLUMN_NAMES[stat] for stat in stats}
    return Endpoint(
        BOX_V3,
        {"personId": "person_id", "teamId": "team_id", **extra_columns, **columns},
        _BOX_REQUEST,
    )


def _build_v2_endpoint(stats: tuple[str, ...], **extra_columns: str) -> Endpoint:
    columns = {_API_FIELD_NAMES[stat][1]: V2_COLUMN_NAMES[stat] for stat in stats}
    return Endpoint(
        BOX_V2,
        {"PLAYER_ID": "player_id", "TEAM_ID": "team_id", **extra_columns, **columns},
        _BOX_REQUEST,
    )


ENDPOINTS = {
    "teams": Endpoint(
        TEAM_DIRECTORY,
        {"id": "id", "abbreviation": "abbreviation", "full_name": "full_name"},
    ),
    "game_log": Endpoint(
        GAME_LOG,
        {
            "GAME_ID": "api_game_id",
            "GAME_DATE": "game_date",
            "MATCHUP": "matchup",
            "TEAM_ID": "team_id",
            "PTS": "pts",
        },
        _LOG_REQUEST,
    ),
    "traditional_v3": _build_v3_endpoint(
        COUNTING_STATS,
        firstName="first_name",
        familyName="family_name",
        position="position",
        minutes="minutes_text",
    ),
    "advanced_v3": _build_v3_endpoint(METRICS),
    "traditional_v2": _build_v2_endpoint(
        COUNTING_STATS, PLAYER_NAME="player_name", MIN="min_text"
    ),
    "advanced_v2": _build_v2_endpoint(METRICS),
}


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add an `outcome` to each response. Invalid ones keep their `body` and get a `reason`; valid ones have `rows`.

    Each body is parsed once. For each game and box-score endpoint, the latest valid response supersedes earlier ones.
    """
    parsed_df = materialize(_parse_responses(responses), partition_by="kind")
    request_key = ["kind", *_BOX_REQUEST]
    box_endpoints = [
        name for name, endpoint in ENDPOINTS.items() if endpoint.request == _BOX_REQUEST
    ]
    by_request = parsed_df.filter(parsed_df.kind.isin(box_endpoints)).groupBy(
        *request_key
    )
    duplicates = by_request.agg(
        F.max("response_id").alias("newest"), F.count("*").alias("answers")
    ).filter("answers > 1")
    outcomes = {
        BROKEN: F.isnotnull("reason"),
        SUPERSEDED: F.col("response_id") < F.col("newest"),
        EMPTY: F.col("row_count") == 0,
        UNPACKED: F.lit(True),
    }
    classified_df = lookup_join(
        parsed_df, materialize(duplicates), request_key, "left"
    ).withColumn("outcome", first_matching_condition_name(outcomes))
    return classified_df.drop("newest", "answers")


def extract_feed_rows(classified_df: DataFrame, table: Table) -> DataFrame:
    """Extract one of the `FEED_TABLES`, adding `response_id`, `endpoint` and `row_ordinal`. `landed_at` is null."""

    def extract_endpoint_rows(name: str, endpoint: Endpoint) -> DataFrame:
        unpacked_df = classified_df.filter(
            (F.col("kind") == name) & (F.col("outcome") == UNPACKED)
        )
        exploded_df = unpacked_df.select(
            "response_id", "endpoint", *endpoint.request, F.posexplode("rows")
        )
        column_exprs = (
            {
                column: f"CAST(NULL AS {sql_type})"
                for column, sql_type in table.types.items()
            }
            | {
                column: f"col[{i}].`{table.types[column]}`"
                for i, column in enumerate(endpoint.columns.values())
            }
            | {
                column: column
                for column in ("response_id", "endpoint", *endpoint.request)
            }
            | {"row_ordinal": "bigint(pos + 1)"}
            | (
                {"feed": "substring_index(endpoint, '_', 1)"}
                if "feed" in table.types
                else {}
            )
        )
        return exploded_df.selectExpr(
            *(f"{value} AS {column}" for column, value in column_exprs.items())
        )

    return union_all(
        extract_endpoint_rows(name, endpoint)
        for name, endpoint in ENDPOINTS.items()
        if endpoint.table is table
    )


def _parse_responses(responses: DataFrame) -> DataFrame:
    def map_by_endpoint(value: Callable[[Endpoint], Column]) -> Column:
        return F.coalesce(
            *(
                F.when(F.col("endpoint") == name, value(endpoint))
                for name, endpoint in ENDPOINTS.items()
            )
        )

    def build_field_specs(endpoint: Endpoint) -> Column:
        types = {
            name: endpoint.table.types[column]
            for name, column in endpoint.columns.items()
        }
        return F.arrays_zip(
            F.lit(list(types)).alias("field"), F.lit(list(types.values())).alias("type")
        )

    # The parser stops after the first JSON value, so append a sentinel to detect trailing content in the body.
    sentinel = F.xxhash64("body")
    document = F.try_parse_json(
        F.concat(F.lit("["), "body", F.lit(","), sentinel.cast("string"), F.lit("]"))
    )
    headers = F.col("headers")
    row_set = F.col("row_set")
    fields = F.col("fields")
    parsed_df = responses.withColumn("document", document).withColumns(
        {
            "is_whole": F.try_variant_get("document", "$[1]", "bigint") == sentinel,
            "headers": F.transform(
                F.try_variant_get("document", "$[0].headers", "array<variant>"),
                _as_string,
            ),
            "row_set": F.try_variant_get(
                "document", "$[0].rowSet", "array<array<variant>>"
            ),
        }
    )
    indexed_fields = F.transform(
        map_by_endpoint(build_field_specs),
        lambda spec: spec.withField(
            "at", F.array_position(headers, spec.field).cast("int")
        ),
    )
    rows = F.transform(
        row_set,
        lambda row: F.transform(
            fields, lambda spec: _cast_json_value(F.get(row, spec.at - 1), spec.type)
        ),
    )
    typed_df = parsed_df.withColumn("fields", indexed_fields).withColumn("rows", rows)

    has_unique_headers = F.size(F.array_distinct(F.array_compact(headers))) == F.size(
        headers
    )
    rejection_reasons = {
        "unknown_endpoint": F.isnull(fields),
        "incomplete_request": ~map_by_endpoint(
            lambda endpoint: all_not_null("endpoint", *endpoint.request)
        ),
        "malformed_body": ~(
            F.col("is_whole") & has_unique_headers & F.forall(row_set, F.isnotnull)
        ).eqNullSafe(True),
        "absent_field": F.exists(
            fields, lambda spec: (spec.at == 0) & ~spec.field.isin(_OPTIONAL_FIELDS)
        ),
        "row_length": F.exists(row_set, lambda row: F.size(row) != F.size(headers)),
        "type": F.exists("rows", lambda row: F.array_contains(row.fits, False)),
    }
    is_invalid = F.isnotnull("reason")
    return typed_df.withColumn(
        "reason", first_matching_condition_name(rejection_reasons)
    ).select(
        "response_id",
        "endpoint",
        *_LOG_REQUEST,
        *_BOX_REQUEST,
        "reason",
        F.when(is_invalid, F.col("body")).alias("body"),
        F.when(~is_invalid, F.col("rows")).alias("rows"),
        F.size("rows").alias("row_count"),
        F.when(is_invalid, BROKEN).otherwise(F.col("endpoint")).alias("kind"),
    )


def _cast_json_value(value: Column, sql_type: Column) -> Column:
    """Cast a JSON value to a struct with the result in the field named by `sql_type` and a `fits` validity flag."""
    double_value = F.when(
        F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
        value.try_cast("double"),
    )
    bigint_value = value.try_cast("bigint")
    casts = {
        "string": _as_string(value),
        "double": double_value,
        "bigint": F.when(
            (bigint_value == double_value)
            & (bigint_value == value.try_cast("decimal(38, 18)")),
            bigint_value,
        ),
    }
    typed_values = {
        name: F.when(sql_type == name, expr) for name, expr in casts.items()
    }
    is_valid = (
        F.isnull(value)
        | F.is_variant_null(value)
        | any_of(map(F.isnotnull, typed_values.values()))
    )
    return F.struct(
        *(expr.alias(name) for name, expr in typed_values.items()),
        is_valid.alias("fits"),
    )


def _as_string(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
