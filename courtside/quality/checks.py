"""Data quality checks for the league tables, one per violation type, with enough detail to fix the data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.logic import any_of, matching_condition_names, all_not_null
from courtside.functions.parsing import PARSERS
from courtside.functions.text import csv_fields, display_name, name_key
from courtside.operators.frames import union_all
from courtside.operators.joins import lookup_join
from courtside.quality.rules import build_invalid_value_columns
from courtside.schema import COUNTING_STATS, LEAGUE_TABLES, LeagueTable
from courtside.sources.csv_files import map_by_file_name, with_field_indexes
from courtside.sources.scratch import materialize
from courtside.sources.tables import League


def find_missing_values(league: League) -> DataFrame:
    """Return one row per null in a required column."""

    def check_table(table: LeagueTable) -> DataFrame:
        null_columns = matching_condition_names(
            {column: F.isnull(column) for column in table.required}
        )
        incomplete_df = league[table.name].filter(~all_not_null(*table.required))
        return incomplete_df.select(
            _table_name_column(table),
            _row_id_column(table),
            F.explode(null_columns).alias("column_name"),
        )

    return union_all(map(check_table, LEAGUE_TABLES))


def find_primary_key_violations(league: League) -> DataFrame:
    """Return one row per duplicate or null primary key. `versions` counts distinct rows; 1 means exact duplicates."""
    key_columns = ["table_name", "key_value"]
    keyed_dfs = [
        league[table.name].select(
            _table_name_column(table), F.col(table.primary_key).alias("key_value"), "*"
        )
        for table in LEAGUE_TABLES
    ]
    counts = union_all(
        df.groupBy(*key_columns).agg(F.count("*").alias("row_count"))
        for df in keyed_dfs
    )
    # Find invalid keys from the ids alone. When there are few, only their rows are shuffled in full.
    invalid_keys = materialize(
        counts.filter((F.col("row_count") > 1) | F.isnull("key_value"))
    )
    versions = union_all(
        lookup_join(df, invalid_keys, key_columns, match_nulls=True)
        .distinct()
        .select(*invalid_keys.columns)
        for df in keyed_dfs
    )
    return versions.groupBy(*invalid_keys.columns).agg(F.count("*").alias("versions"))


def find_unique_key_violations(league: League) -> DataFrame:
    """Return one row per duplicated unique key, with the minimum and maximum id of the rows that share it."""

    def check_table(table: LeagueTable) -> DataFrame:
        return (
            league[table.name]
            .filter(all_not_null(*table.unique_key))
            .groupBy(*table.unique_key)
            .agg(
                F.count("*").alias("row_count"),
                F.min(table.primary_key).alias("first_id"),
                F.max(table.primary_key).alias("last_id"),
            )
            .filter(F.col("row_count") > 1)
            .withColumn("key_text", F.concat_ws("|", *table.unique_key))
            .select(
                _table_name_column(table),
                "key_text",
                "row_count",
                "first_id",
                "last_id",
            )
        )

    return union_all(check_table(table) for table in LEAGUE_TABLES if table.unique_key)


def find_invalid_values(league: League) -> DataFrame:
    """Return one row per conference or status outside the allowed values, and per game where a team plays itself."""
    return union_all(
        league[table.name].select(
            _table_name_column(table),
            _row_id_column(table),
            F.lit(rule).alias("rule"),
            value.alias("bad_value"),
        )
        for table in LEAGUE_TABLES
        for rule, value in build_invalid_value_columns(table).items()
    ).filter(F.isnotnull("bad_value"))


def find_foreign_key_violations(league: League) -> DataFrame:
    """Return one row per foreign key value that is missing from its parent table."""

    def check_foreign_key(
        table: LeagueTable, column: str, parent: LeagueTable
    ) -> DataFrame:
        child_df = league[table.name].select(
            _table_name_column(table),
            _row_id_column(table),
            F.lit(column).alias("column_name"),
            F.lit(parent.name).alias("parent_table"),
            F.col(column).alias("missing_id"),
        )
        parent_ids = league[parent.name].select(
            F.col(parent.primary_key).alias("missing_id")
        )
        return lookup_join(
            child_df.filter(F.isnotnull("missing_id")),
            parent_ids,
            ["missing_id"],
            "left_anti",
        )

    return union_all(
        check_foreign_key(table, *fk)
        for table in LEAGUE_TABLES
        for fk in table.foreign_keys.items()
    )


def find_type_violations(records: DataFrame) -> DataFrame:
    """Return one row per delivered CSV field that cannot be parsed as its column's type."""
    field_specs = F.arrays_zip(
        map_by_file_name(LEAGUE_TABLES, lambda table: table.columns).alias(
            "column_name"
        ),
        map_by_file_name(LEAGUE_TABLES, lambda table: list(table.types.values())).alias(
            "expected_type"
        ),
        F.col("indexes").alias("index"),
    )
    split_df = with_field_indexes(records, LEAGUE_TABLES).withColumn(
        "texts", csv_fields(F.col("record_text"))
    )
    fields_df = split_df.select("*", F.inline_outer(field_specs)).withColumn(
        "raw_text", F.get("texts", "index")
    )
    parse_failed = any_of(
        (fields_df.expected_type == dtype) & F.isnull(parse(fields_df.raw_text))
        for dtype, parse in PARSERS.items()
    )
    table_name = F.substring_index("file_name", ".", 1).alias("table_name")
    return fields_df.filter((fields_df.raw_text != "") & parse_failed).select(
        "delivery_id",
        table_name,
        "record_no",
        "column_name",
        "expected_type",
        "raw_text",
    )


def find_inconsistent_lines(lines: DataFrame) -> DataFrame:
    """Return one row per stat line and consistency rule it violates. Null values do not count as violations."""
    shot_types = ("field_goals", "three_points", "free_throws")
    expected_points = (
        2 * lines.field_goals_made + lines.three_points_made + lines.free_throws_made
    )
    violation_conditions = {
        "negative": (lines.minutes_played < 0) | (F.least(*COUNTING_STATS) < 0),
        "made_over_attempted": any_of(
            lines[f"{shot}_made"] > lines[f"{shot}_attempted"] for shot in shot_types
        ),
        "threes_over_field_goals": any_of(
            lines[f"three_points_{suffix}"] > lines[f"field_goals_{suffix}"]
            for suffix in ("made", "attempted")
        ),
        "points_mismatch": lines.points != expected_points,
    }
    invalid_df = lines.filter(any_of(violation_conditions.values()))
    return invalid_df.select(
        "stat_id",
        F.explode(matching_condition_names(violation_conditions)).alias("rule"),
        "game_id",
        "player_id",
    ).distinct()


def namesakes(players: DataFrame) -> DataFrame:
    """Return players who share a name, ignoring case and spacing.

    `same_as` is the lowest id among players with the same name, team, height and weight. If it differs from the
    player's own id, the record is probably a duplicate.
    """
    match_keys = ["name_key", "team_id", "height_inches", "weight_lbs"]
    named_players = players.withColumn("name_key", name_key(display_name())).filter(
        F.col("name_key") != ""
    )
    match_groups = named_players.groupBy(*match_keys).agg(
        F.min("player_id").alias("same_as"), F.count("*").alias("entries")
    )
    duplicate_names = (
        match_groups.groupBy("name_key")
        .agg(F.sum("entries").alias("namesakes"))
        .filter(F.col("namesakes") > 1)
    )
    matched_df = lookup_join(
        named_players,
        lookup_join(match_groups, duplicate_names, ["name_key"]),
        match_keys,
        match_nulls=True,
    )
    return matched_df.select("player_id", "name_key", "namesakes", "same_as")


def _table_name_column(table: LeagueTable) -> Column:
    return F.lit(table.name).alias("table_name")


def _row_id_column(table: LeagueTable) -> Column:
    return F.col(table.primary_key).alias("row_id")
