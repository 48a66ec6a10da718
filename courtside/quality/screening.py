"""Row-level validation and deduplication to decide which rows a load accepts or rejects.

A validated table has an `outcome` column: "loaded", or the first rule the row violates. Parent tables are validated
before their children, so rejections cascade and the loaded rows satisfy every rule.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.logic import first_matching_condition_name
from courtside.operators.joins import lookup_join, with_match_flag
from courtside.quality.rules import (
    FOREIGN_KEY_RULE,
    PRIMARY_KEY_RULE,
    REQUIRED_RULE,
    UNIQUE_RULE,
    InvalidIds,
    find_duplicate_keys,
    build_row_violation_conditions,
    with_orphan_flag,
    with_duplicate_key_flags,
)
from courtside.schema import LeagueTable
from courtside.sources.scratch import materialize
from courtside.sources.tables import League

LOADED = "loaded"
DUPLICATE = "copy"


def is_loaded() -> Column:
    return F.col("outcome") == LOADED


def validate_rows(
    table: LeagueTable,
    df: DataFrame,
    parents: League,
    scope: Sequence[str] = (),
    ids: InvalidIds | None = None,
) -> DataFrame:
    """Reject rows with a row-level violation, a null primary key or a missing parent. Duplicate keys still pass."""
    conditions = build_row_violation_conditions(table, df) | {
        FOREIGN_KEY_RULE: F.col("orphan")
    }
    conditions[REQUIRED_RULE] |= F.isnull(table.primary_key)
    outcome = F.coalesce(first_matching_condition_name(conditions), F.lit(LOADED))
    return (
        with_orphan_flag(table, df, parents, scope, ids)
        .withColumn("outcome", outcome)
        .drop("orphan")
    )


def deduplicate_keep_first(
    table: LeagueTable,
    validated_df: DataFrame,
    sort_key: Column,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate valid rows by primary key, then by unique key, loading only the row with the lowest `sort_key`."""
    validated_df = _reject_later_duplicates(
        validated_df, [*scope, table.primary_key], sort_key, PRIMARY_KEY_RULE
    )
    return (
        _reject_later_duplicates(
            validated_df, [*scope, *table.unique_key], sort_key, UNIQUE_RULE
        )
        if table.unique_key
        else validated_df
    )


def deduplicate_by_id_order(
    table: LeagueTable, validated_df: DataFrame, ids: InvalidIds, reverse: bool = False
) -> DataFrame:
    """Deduplicate identical valid rows, reject primary key conflicts, and load the highest ID per unique key.

    `reverse` loads the lowest ID instead. Identical rows collapse to one row per outcome, with the count in `copies`.
    """
    # A valid row with a unique ID has no exact duplicate, so only the other rows need a full-row comparison.
    flagged_df = with_match_flag(validated_df, ids.repeated[table.name], "repeats_id")
    is_valid_with_unique_id = is_loaded() & ~F.col("repeats_id")
    if table.unique_key:
        # Also materialize rows that may fail the unique key check, so listing rejected rows needs no extra scan.
        has_key_conflict = (F.count("*") > 1) & F.bool_or(~F.col("repeats_id"))
        key_status = (
            flagged_df.filter(is_loaded())
            .groupBy(*table.unique_key)
            .agg(has_key_conflict.alias("contested"))
        )
        flagged_df = with_match_flag(
            flagged_df,
            materialize(key_status.filter("contested").drop("contested")),
            "has_rival",
        )
        is_accepted = is_valid_with_unique_id & ~F.col("has_rival")
        unresolved_df = materialize(flagged_df.filter(~is_accepted))
    else:
        is_accepted = is_valid_with_unique_id
        unresolved_df = flagged_df.filter(~is_valid_with_unique_id)
    distinct_df = materialize(
        unresolved_df.filter(~is_valid_with_unique_id)
        .groupBy(*validated_df.columns)
        .agg(F.count("*").alias("copies"))
    )
    candidates_df = distinct_df.filter(is_loaded())
    outcome = F.when(F.col("shares_id"), PRIMARY_KEY_RULE).otherwise(LOADED)
    deduped_df = with_match_flag(
        candidates_df,
        find_duplicate_keys(candidates_df, [table.primary_key]),
        "shares_id",
    )
    deduped_df = deduped_df.withColumn("outcome", outcome).select(*validated_df.columns)
    if table.unique_key:
        sort_key = (
            F.col(table.primary_key) if reverse else F.bitwise_not(table.primary_key)
        )
        conflicting_df = unresolved_df.filter(is_valid_with_unique_id).select(
            *validated_df.columns
        )
        deduped_df = _reject_later_duplicates(
            deduped_df.union(conflicting_df), table.unique_key, sort_key, UNIQUE_RULE
        )
    accepted_df = (
        flagged_df.filter(is_accepted)
        .withColumn("outcome", F.lit(LOADED))
        .select(*validated_df.columns)
    )
    deduped_df = deduped_df.union(accepted_df).withColumn("copies", F.lit(1))
    duplicates_df = candidates_df.filter("copies > 1").withColumns(
        {"outcome": F.lit(DUPLICATE), "copies": F.col("copies") - 1}
    )
    return deduped_df.unionByName(duplicates_df).unionByName(
        distinct_df.filter(~is_loaded())
    )


def deduplicate_reject_conflicts(
    table: LeagueTable, validated_df: DataFrame
) -> DataFrame:
    """Deduplicate identical valid rows, and reject all valid rows that share a key but differ in other columns.

    Identical rows collapse to one row per outcome, with the count in `copies`.
    """
    distinct_df = materialize(
        validated_df.groupBy(*validated_df.columns).agg(F.count("*").alias("copies"))
    )
    violated_rule = first_matching_condition_name(
        {PRIMARY_KEY_RULE: F.col("shares_id"), UNIQUE_RULE: F.col("shares_unique_key")}
    )
    first_outcome = F.struct(
        F.coalesce(violated_rule, F.lit(LOADED)).alias("outcome"),
        F.lit(1).cast("bigint").alias("copies"),
    )
    duplicate_outcome = F.struct(
        F.lit(PRIMARY_KEY_RULE).alias("outcome"), (F.col("copies") - 1).alias("copies")
    )
    resolved_df = (
        with_duplicate_key_flags(table, distinct_df.filter(is_loaded()))
        .select(
            *validated_df.drop("outcome").columns,
            F.inline(F.array(first_outcome, duplicate_outcome))
        )
        .filter(F.col("copies") > 0)
    )
    return resolved_df.unionByName(distinct_df.filter(~is_loaded()))


def _reject_later_duplicates(
    validated_df: DataFrame, key_columns: Sequence[str], sort_key: Column, rule: str
) -> DataFrame:
    key_counts = (
        validated_df.filter(is_loaded())
        .groupBy(*key_columns)
        .agg(F.min(sort_key).alias("_first"), F.count("*").alias("_n"))
    )
    # Join back only the duplicate keys. Materializing them shows Spark how few there are, so it can avoid a shuffle.
    duplicate_keys = materialize(key_counts.filter(F.col("_n") > 1).drop("_n"))
    outcome = F.when(is_loaded() & (sort_key > F.col("_first")), rule).otherwise(
        F.col("outcome")
    )
    return (
        lookup_join(validated_df, duplicate_keys, key_columns, "left")
        .withColumn("outcome", outcome)
        .drop("_first")
    )
