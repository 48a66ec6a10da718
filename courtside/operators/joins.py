"""Joins that tolerate skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.logic import all_not_null


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join `df` to a lookup table with few rows per key, in a way that allows Spark's skew join optimization.

    No join hint is used: Spark broadcasts a side if its runtime size allows, and shuffles otherwise. Adaptive query
    execution then splits skewed partitions, but only if neither of the join's shuffles is shared. A plain equi-join
    shares them with any upstream or downstream aggregation on the same key, which leaves the hot key in one task.
    A null-safe comparison is partitioned differently and never shares them.
    """
    if not match_nulls:
        lookup_df = lookup_df.filter(all_not_null(*join_keys))
    aliases = {column: f"_looked_up_{column}" for column in join_keys}
    join_condition = F.expr(
        " AND ".join(f"`{column}` <=> `{alias}`" for column, alias in aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def with_match_flag(
    df: DataFrame, keys: DataFrame, flag_col: str, *, match_nulls: bool = False
) -> DataFrame:
    """Add a boolean `flag_col` indicating whether each row has a match in `keys`, which must be deduplicated."""
    joined = lookup_join(
        df,
        keys.withColumn(flag_col, F.lit(True)),
        keys.columns,
        "left",
        match_nulls=match_nulls,
    )
    return joined.withColumn(flag_col, F.isnotnull(flag_col))


def as_of_join(
    df: DataFrame, history: DataFrame, join_key: str, *, day: str, since: str
) -> DataFrame:
    """Join each row to the latest `history` entry for its key where `since` is on or before `day`.

    `history` must have one entry per key and date. The window runs over a key's distinct days, so the work per task
    is bounded by the number of dates rather than the number of rows. Unmatched rows get nulls.
    """
    entry = F.struct(*(column for column in history.columns if column != join_key))
    entries = history.select(join_key, F.col(since).alias(day), entry.alias("_entry"))
    distinct_days = df.select(join_key, day).distinct()
    entries_first_window = Window.partitionBy(join_key).orderBy(day, F.isnull("_entry"))
    effective_entries = (
        entries.unionByName(distinct_days, allowMissingColumns=True)
        .withColumn(
            "_in_force", F.last("_entry", ignorenulls=True).over(entries_first_window)
        )
        .filter(F.isnull("_entry") & F.isnotnull("_in_force"))
        .select(join_key, day, "_in_force.*")
    )
    return lookup_join(df, effective_entries, [join_key, day], "left")
