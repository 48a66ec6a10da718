"""Validate rows against the rules declared in `courtside.schema`.

`scope` lists columns, such as `delivery_id`, that partition the tables into independent leagues: uniqueness and
referential integrity are only checked within a scope. Nulls can only violate `required` and `primary_key`.

Cross-row rules are checked on the key columns alone, and the violating keys are materialized. Once Spark knows how
small that result is, it can join it back without shuffling the rows or broadcasting an entire parent table.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.logic import any_of, matching_condition_names, all_not_null
from courtside.operators.frames import union_all
from courtside.operators.joins import lookup_join, with_match_flag
from courtside.schema import LEAGUE_TABLES, LeagueTable
from courtside.sources.csv_files import FAILED_FIELDS
from courtside.sources.scratch import materialize, materialize_partitions
from courtside.sources.tables import League, for_each_table

TYPE_RULE = "type"
REQUIRED_RULE = "required"
ALLOWED_VALUE_RULE = "allowed_value"
DISTINCT_TEAMS_RULE = "distinct_teams"
FOREIGN_KEY_RULE = "foreign_key"
PRIMARY_KEY_RULE = "primary_key"
UNIQUE_RULE = "unique"


@dataclass(frozen=True)
class InvalidIds:
    """Materialized DataFrames of duplicate IDs and of referenced IDs that do not exist, keyed by table name."""

    repeated: League
    missing: League


def get_applicable_rules(table: LeagueTable) -> list[str]:
    """Return the rules that apply to the table's already typed rows."""
    constraints = {
        UNIQUE_RULE: table.unique_key,
        ALLOWED_VALUE_RULE: table.allowed_values,
        DISTINCT_TEAMS_RULE: table.opponents,
        FOREIGN_KEY_RULE: table.foreign_keys,
    }
    return [
        REQUIRED_RULE,
        PRIMARY_KEY_RULE,
        *(rule for rule, constraint in constraints.items() if constraint),
    ]


def build_invalid_value_columns(table: LeagueTable) -> dict[str, Column]:
    """Build a column per value rule that holds the invalid value as a string, or null if the row passes."""
    invalid_values = {}
    if table.allowed_values:
        invalid_values[ALLOWED_VALUE_RULE] = F.coalesce(
            *(
                F.when(~F.col(column).isin(*allowed), F.col(column))
                for column, allowed in table.allowed_values.items()
            )
        )
    if table.opponents:
        home, away = map(F.col, table.opponents)
        invalid_values[DISTINCT_TEAMS_RULE] = F.when(home == away, home.cast("string"))
    return invalid_values


def build_row_violation_conditions(
    table: LeagueTable, df: DataFrame
) -> dict[str, Column]:
    """Build a violation condition per row-level rule, including the type rule for rows parsed from text."""
    conditions = (
        {TYPE_RULE: F.size(FAILED_FIELDS) > 0} if FAILED_FIELDS in df.columns else {}
    )
    conditions[REQUIRED_RULE] = ~all_not_null(*table.required)
    return conditions | {
        rule: value.isNotNull()
        for rule, value in build_invalid_value_columns(table).items()
    }


def find_invalid_ids(
    league: League,
    tables: Sequence[LeagueTable],
    scope: Sequence[str] = (),
    *,
    references_only: bool = False,
) -> InvalidIds:
    """Find duplicate primary keys and unmatched foreign keys, scanning each of `tables` and their parents once.

    Both checks count the rows that have an ID as their primary key: the ID is invalid unless there is exactly one.
    With `references_only`, only the parent tables' IDs are counted.
    """
    parents = [parent for table in tables for parent in table.foreign_keys.values()]
    pk_tables = list(dict.fromkeys(parents if references_only else [*tables, *parents]))

    def build_key_struct(
        table: LeagueTable, column: str, is_primary_key: Column
    ) -> Column:
        table_no = F.lit(pk_tables.index(table)).alias("table_no")
        return F.struct(
            table_no, F.col(column).alias("id"), is_primary_key.alias("owns")
        )

    def unpivot_keys(table: LeagueTable) -> DataFrame:
        key_structs = (
            [
                build_key_struct(
                    table, table.primary_key, all_not_null(*scope, table.primary_key)
                )
            ]
            if table in pk_tables
            else []
        )
        if table in tables:
            key_structs += [
                build_key_struct(parent, column, F.lit(False))
                for column, parent in table.foreign_keys.items()
            ]
        return (
            league[table.name]
            .select(*scope, F.inline(F.array(*key_structs)))
            .filter(F.isnotnull("id"))
        )

    ids_df = union_all(map(unpivot_keys, dict.fromkeys([*tables, *parents])))
    ids_df = ids_df.groupBy(*scope, "table_no", "id").agg(
        F.count_if("owns").alias("owners")
    )
    partition_key = F.concat_ws(
        "_", F.when(F.col("owners") == 0, "missing").otherwise("repeated"), "table_no"
    )
    partitions = materialize_partitions(
        ids_df.filter("owners <> 1").select(*scope, "id", partition_key.alias("part")),
        "part",
        (
            f"{violation_type}_{table_no}"
            for violation_type in ("repeated", "missing")
            for table_no in range(len(pk_tables))
        ),
    )

    def get_ids_by_table(violation_type: str) -> League:
        return {
            table.name: partitions[f"{violation_type}_{table_no}"].withColumnRenamed(
                "id", table.primary_key
            )
            for table_no, table in enumerate(pk_tables)
        }

    return InvalidIds(get_ids_by_table("repeated"), get_ids_by_table("missing"))


def with_orphan_flag(
    table: LeagueTable,
    df: DataFrame,
    parents: League,
    scope: Sequence[str] = (),
    invalid_ids: InvalidIds | None = None,
) -> DataFrame:
    """Add an `orphan` flag for rows with a foreign key missing from `parents`. Pass `invalid_ids` to avoid a scan."""
    if invalid_ids is None and table.foreign_keys:
        invalid_ids = find_invalid_ids(
            {**parents, table.name: df}, [table], scope, references_only=True
        )
    flagged_df = df.withColumn("orphan", F.lit(False))
    for column, parent in table.foreign_keys.items():
        missing_ids = invalid_ids.missing[parent.name].withColumnRenamed(
            parent.primary_key, column
        )
        flagged_df = with_match_flag(
            flagged_df, missing_ids, "lacks_parent", match_nulls=True
        )
        flagged_df = flagged_df.withColumn(
            "orphan", F.col("orphan") | F.col("lacks_parent")
        ).drop("lacks_parent")
    return flagged_df


def find_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return a materialized DataFrame of the keys that occur in more than one row."""
    return materialize(
        df.groupBy(*key_columns).count().filter(F.col("count") > 1).drop("count")
    )


def with_duplicate_key_flags(
    table: LeagueTable,
    df: DataFrame,
    scope: Sequence[str] = (),
    invalid_ids: InvalidIds | None = None,
) -> DataFrame:
    """Flag rows with duplicate keys in `shares_id` and `shares_unique_key`. Pass `invalid_ids` to avoid a scan."""
    is_precomputed = invalid_ids is not None and table.name in invalid_ids.repeated
    duplicate_keys = {
        "shares_id": (
            invalid_ids.repeated[table.name]
            if is_precomputed
            else find_duplicate_keys(df, [*scope, table.primary_key])
        )
    }
    if table.unique_key:
        duplicate_keys["shares_unique_key"] = find_duplicate_keys(
            df, [*scope, *table.unique_key]
        )
    for flag in ("shares_id", "shares_unique_key"):
        if flag in duplicate_keys and not duplicate_keys[flag].isEmpty():
            df = with_match_flag(df, duplicate_keys[flag], flag)
        else:
            # Without the join, filters on other violations are pushed down to the scan and skip files that have none.
            df = df.withColumn(flag, F.lit(False))
    return df


def violations(
    league: League,
    scope: Sequence[str] = (),
    locate_by: Sequence[str] = (),
    tables: Sequence[LeagueTable] = LEAGUE_TABLES,
) -> DataFrame:
    """Return `table_name`, `row_id` and `rule` for each rule violated by each row of `tables`.

    `first_of_row` is true for one violation per invalid row, so rows can be counted. All rows with a duplicate key
    are invalid, and an invalid parent still satisfies a foreign key. `locate_by` lists extra columns to include.
    """
    # Leaf tables are the largest. Their IDs are counted separately so that no task holds IDs from several of them.
    invalid_ids = (
        find_invalid_ids(league, tables, scope, references_only=True)
        if any(t.foreign_keys for t in tables)
        else None
    )

    def find_table_violations(table: LeagueTable) -> DataFrame:
        # Evaluate row-level rules first so that only the keys and these flags go through the joins.
        row_conditions = build_row_violation_conditions(table, league[table.name])
        df = league[table.name].withColumns(row_conditions)
        df = with_orphan_flag(
            table,
            with_duplicate_key_flags(table, df, scope, invalid_ids),
            league,
            scope,
            invalid_ids,
        )
        conditions = {rule: F.col(rule) for rule in row_conditions} | {
            FOREIGN_KEY_RULE: F.col("orphan"),
            PRIMARY_KEY_RULE: F.isnull(table.primary_key) | F.col("shares_id"),
            UNIQUE_RULE: F.col("shares_unique_key"),
        }
        return df.filter(any_of(conditions.values())).select(
            *scope,
            F.lit(table.name).alias("table_name"),
            *locate_by,
            F.col(table.primary_key).alias("row_id"),
            F.posexplode(matching_condition_names(conditions)).alias("rule_no", "rule"),
        )

    violations_by_table = for_each_table(
        league[tables[0].name].sparkSession, find_table_violations, tables
    )
    return (
        union_all(violations_by_table.values())
        .withColumn("first_of_row", F.col("rule_no") == 0)
        .drop("rule_no")
    )
