"""Column-level profiling for exploring unvalidated league tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.distributions import (
    compute_distribution_from_counts,
    quantile,
    standard_deviation,
)
from courtside.operators.frames import create_small_dataframe, union_all
from courtside.schema import LEAGUE_TABLES, LeagueTable
from courtside.sources.scratch import materialize
from courtside.sources.tables import League

_COLUMNS = [(table, column) for table in LEAGUE_TABLES for column in table.columns]


def profile_columns(league: League) -> DataFrame:
    """Compute exact non-null, null and distinct counts per column, plus unrounded statistics for numeric measures.

    Each table is scanned once and aggregated to value counts, from which all other metrics are derived.
    """
    unpivoted_df = union_all(
        _unpivot_columns(table, league[table.name]) for table in LEAGUE_TABLES
    )
    value_counts = materialize(unpivoted_df.groupBy(*unpivoted_df.columns).count())
    is_null = F.isnull("whole") & F.isnull("number") & F.isnull("text")
    count_aggs = {
        "value_count": F.sum(F.when(~is_null, F.col("count"))),
        "null_count": F.sum(F.when(is_null, F.col("count"))),
        "distinct_count": F.count_if(~is_null),
    }

    measure_indices = [
        index
        for index, (table, column) in enumerate(_COLUMNS)
        if table.types[column] in ("bigint", "double") and not column.endswith("_id")
    ]
    measure_counts = (
        value_counts.filter(value_counts.column_no.isin(measure_indices) & ~is_null)
        .groupBy(
            "column_no",
            F.coalesce("number", value_counts.whole.cast("double")).alias("value"),
        )
        .agg(F.sum("count").alias("occurrences"))
    )
    summary_aggs = {
        "mean": F.max("mean"),
        "std": standard_deviation("value"),
        "min_value": F.min("value"),
        **{f"p{percent}": quantile("value", percent / 100) for percent in (25, 50, 75)},
        "max_value": F.max("value"),
    }

    column_metadata = [
        (index, table.name, column) for index, (table, column) in enumerate(_COLUMNS)
    ]
    profile = create_small_dataframe(
        value_counts.sparkSession,
        column_metadata,
        "column_no int, table_name string, column_name string",
    )
    for df, aggregates in (
        (value_counts, count_aggs),
        (
            compute_distribution_from_counts(measure_counts, ["column_no"], "value"),
            summary_aggs,
        ),
    ):
        column_stats = df.groupBy("column_no").agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )
        profile = profile.join(column_stats, "column_no", "left")
    return profile.fillna(0, list(count_aggs)).orderBy("column_no").drop("column_no")


def _unpivot_columns(table: LeagueTable, df: DataFrame) -> DataFrame:
    """Unpivot to one row per field, with its `column_no` and its value in `whole`, `number` or `text` by type."""

    def build_struct_expr(column: str) -> str:
        exprs_by_type = {
            "bigint": (column, "NULL", "NULL"),
            "date": (f"unix_date({column})", "NULL", "NULL"),
            "double": ("NULL", column, "NULL"),
            "string": ("NULL", "NULL", column),
        }
        template = "struct({} AS column_no, bigint({}) AS whole, double({}) AS number, string({}) AS text)"
        return template.format(
            _COLUMNS.index((table, column)), *exprs_by_type[table.types[column]]
        )

    return df.selectExpr(
        f"inline(array({', '.join(map(build_struct_expr, table.columns))}))"
    )
