"""League load strategies: all-or-nothing, or load the valid rows and quarantine the rest."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators.frames import create_small_dataframe, union_all
from courtside.quality.rules import violations
from courtside.quality.screening import is_loaded
from courtside.reports.league import build_headline_reports
from courtside.schema import DEPENDENCY_LEVELS, LEAGUE_TABLES, LeagueTable
from courtside.sources.store import Draft, Store
from courtside.sources.tables import League, for_each_table

VIOLATIONS = "violations"
QUARANTINE = "quarantine"
LOAD_REPORT = "load_report"


def reset_league(store: Store) -> None:
    """Publish empty versions of the six league tables with their declared schemas."""
    with store.publishing() as draft:
        write_league(draft, create_empty_league(store.spark))


def create_empty_league(spark: SparkSession) -> League:
    return {
        table.name: create_small_dataframe(spark, [], table.schema)
        for table in LEAGUE_TABLES
    }


def write_league(
    draft: Draft, league: League, scope_columns: Sequence[str] = ()
) -> League:
    """Overwrite the six league tables in a draft and return the written tables."""
    return for_each_table(
        draft.spark,
        lambda table: draft.replace(
            table.name, league[table.name].select(*scope_columns, *table.columns)
        ),
    )


def load_all_or_nothing(
    league: League, store: Store, extra_violations: DataFrame | None = None
) -> DataFrame:
    """Publish the six league tables if there are no violations; otherwise leave the stored tables unchanged.

    `extra_violations` holds additional violations found by the caller. Those with `first_of_row` set each represent
    an invalid row that could not be added to its table. The violations and the returned load report (built, bad and
    loaded row counts per table) are always published.
    """
    violations_df = violations(league)
    built_df = union_with_table_name(league)
    if extra_violations is not None:
        violations_df = violations_df.unionByName(
            extra_violations, allowMissingColumns=True
        )
        built_df = built_df.union(
            extra_violations.filter("first_of_row").select("table_name")
        )
    with store.publishing() as draft:
        violations_df = draft.replace(VIOLATIONS, violations_df)
        is_valid = violations_df.isEmpty()
        loaded_df = (
            union_with_table_name(write_league(draft, league))
            if is_valid
            else violations_df.limit(0)
        )
        counts = count_rows_by_table(
            rows_built=built_df,
            bad_rows=violations_df.filter("first_of_row"),
            rows_loaded=loaded_df,
        )
        published = F.lit(is_valid).alias("published")
        return draft.replace(
            LOAD_REPORT,
            counts.select(
                "table_name", "rows_built", "bad_rows", published, "rows_loaded"
            ),
        )


def load_valid_rows(
    draft: Draft,
    validate_table: Callable[[LeagueTable, League], DataFrame],
    scope_columns: Sequence[str] = (),
) -> League:
    """Write the valid rows of the six league tables in dependency order and return all rows with their outcomes.

    `validate_table` returns a table's rows with an `outcome` column, validated against the tables loaded so far. Its
    result is evaluated once for the write and again by the caller, so expensive upstream steps should be materialized.
    """
    outcomes = {}
    for level in DEPENDENCY_LEVELS:
        loaded_tables = {name: draft.read(name) for name in outcomes}

        def load_table(
            table: LeagueTable, parents: League = loaded_tables
        ) -> DataFrame:
            validated_df = validate_table(table, parents)
            draft.replace(
                table.name,
                validated_df.filter(is_loaded()).select(*scope_columns, *table.columns),
            )
            return validated_df

        outcomes |= for_each_table(draft.spark, load_table, level)
    return outcomes


def get_rejected_rows(outcomes: League) -> DataFrame:
    """Return the rejected rows of the six validated tables as `table_name`, `reason`, `copies`, `row_id` and `row`."""
    return union_all(
        outcomes[table.name]
        .filter(~is_loaded())
        .select(
            F.lit(table.name).alias("table_name"),
            F.col("outcome").alias("reason"),
            "copies",
            F.col(table.primary_key).alias("row_id"),
            F.to_json(F.struct(*table.columns), {"ignoreNullFields": "false"}).alias(
                "row"
            ),
        )
        for table in LEAGUE_TABLES
    )


def with_headline_reports(
    counts: DataFrame, league: League, scope_columns: Sequence[str] = ()
) -> DataFrame:
    """Union the per-table load counts, as the `rows_loaded` report, with the league's headline reports."""
    row_no = F.array_position(
        F.lit([table.name for table in LEAGUE_TABLES]), F.col("table_name")
    ).alias("row_no")
    report_columns = [
        column for column in counts.columns if column not in scope_columns
    ]
    load_report = counts.select(
        *scope_columns, F.lit("rows_loaded").alias("report"), row_no, *report_columns
    )
    return load_report.unionByName(
        build_headline_reports(league, scope_columns), allowMissingColumns=True
    )


def union_with_table_name(league: League, *columns: Column | str) -> DataFrame:
    """Union the tables into one DataFrame containing `table_name` and the given columns."""
    return union_all(
        df.select(F.lit(name).alias("table_name"), *columns)
        for name, df in league.items()
    )


def count_rows_by_table(
    scopes: DataFrame | None = None, **named_dfs: DataFrame
) -> DataFrame:
    """Return one row per league table and row of `scopes`, with a count column for each named DataFrame.

    Each named DataFrame needs a `table_name` column. Rows are weighted by the `copies` column when present.
    """
    if scopes is None:
        scopes = (
            next(iter(named_dfs.values()))
            .sparkSession.range(1, numPartitions=1)
            .drop("id")
        )
    group_keys = [*scopes.columns, "table_name"]
    combined_df = scopes.withColumn(
        "table_name", F.explode(F.lit([table.name for table in LEAGUE_TABLES]))
    )
    for name, df in named_dfs.items():
        weight = F.col("copies") if "copies" in df.columns else F.lit(1)
        combined_df = combined_df.unionByName(
            df.select(*group_keys, weight.alias(name)), allowMissingColumns=True
        )
    return combined_df.groupBy(*group_keys).agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in named_dfs)
    )
