"""Read and write CSV files with headers. Columns are resolved by name and parsed into their declared types."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.parsing import PARSERS
from courtside.functions.text import csv_fields, format_plain_decimal
from courtside.operators.joins import lookup_join
from courtside.schema import Table
from courtside.sources.csv_records import read_records
from courtside.sources.scratch import materialize

FAILED_FIELDS = "failed_fields"

# Quotes are escaped by doubling them, so backslashes are literal. Whitespace is not trimmed.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Whichever of these columns are present identify a record's source file.
_FILE_COLUMNS = ("delivery_id", "file_name", "file")


def file_name_of(table: Table) -> str:
    return f"{table.name}.csv"


def write_csv(df: DataFrame, folder: str) -> None:
    """Write UTF-8 CSV files with headers and no scientific notation. Nulls and empty strings become empty fields."""
    formatted = {
        name: format_plain_decimal(df[f"`{name}`"])
        for name, sql_type in df.dtypes
        if sql_type == "double"
    }
    df.withColumns(formatted).write.csv(folder, emptyValue="", **_CSV_OPTIONS)


def read_csv(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a CSV file or folder via `parse_records`. Each file has its own header and is splittable at any size."""
    records = read_records(spark, path).withColumn(
        "file_name", F.lit(file_name_of(table))
    )
    return parse_records(with_field_indexes(records, [table]), table)


def map_by_file_name(
    tables: Sequence[Table], value_fn: Callable[[Table], list[str]]
) -> Column:
    """Return a column holding `value_fn(table)` for the table that matches each record's `file_name`."""
    return F.coalesce(
        *(
            F.when(F.col("file_name") == file_name_of(table), F.lit(value_fn(table)))
            for table in tables
        )
    )


def with_field_indexes(records: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Return the tables' data records with `indexes`: each declared column's position in the file's header, or -1.

    Records with a `file` column are already partitioned by input split, and are not shuffled if the headers can be
    broadcast. Landed records always use a sort-merge join, whose shuffle distributes the costly parsing across tasks.
    """
    join_keys = [column for column in _FILE_COLUMNS if column in records.columns]
    selected = records.filter(
        F.col("file_name").isin(*map(file_name_of, tables))
    ).select(*join_keys, "record_no", "record_text")
    declared_columns = map_by_file_name(tables, lambda table: table.columns)
    indexes = F.transform(
        declared_columns,
        lambda name: F.array_position(csv_fields(F.col("record_text")), name) - 1,
    )
    headers = selected.filter("record_no = 0").select(
        *join_keys, indexes.cast("array<int>").alias("indexes")
    )
    data_records = selected.filter("record_no <> 0")
    if "file" in join_keys:
        return lookup_join(data_records, materialize(headers), join_keys, "left")
    return lookup_join(data_records.hint("merge"), headers, join_keys, "left")


def parse_records(indexed_df: DataFrame, table: Table) -> DataFrame:
    """Parse records with `indexes` into typed rows using `with_declared_types`. Empty or missing fields become null."""
    field_exprs = (
        f"nullif(get(fields, indexes[{i}]), '') AS {column}"
        for i, column in enumerate(table.columns)
    )
    fields_df = indexed_df.withColumn("fields", csv_fields(F.col("record_text")))
    return with_declared_types(
        fields_df.selectExpr("*", *field_exprs).drop("fields", "indexes"), table
    )


def with_declared_types(df: DataFrame, table: Table) -> DataFrame:
    """Parse string columns into the table's declared types. Fields that fail to parse become null.

    The `failed_fields` array holds the `column_name` and `raw_text` of each failure.
    """
    # Parse all columns of the same type as one array. A parser per column would generate code that exceeds the
    # JVM's compilation size limit, and run several times slower.
    arrays, value_exprs = {}, {}
    for sql_type, parser in PARSERS.items():
        if columns := [
            column for column in table.columns if table.types[column] == sql_type
        ]:
            arrays[f"_{sql_type}s"] = F.transform(
                F.expr(f"array({', '.join(columns)})"), parser
            )
            value_exprs |= {
                column: f"_{sql_type}s[{i}]" for i, column in enumerate(columns)
            }

    failures_sql = ", ".join(
        f"if({column} IS NOT NULL AND {value} IS NULL, struct('{column}' AS column_name, {column} AS raw_text), NULL)"
        for column, value in value_exprs.items()
    )
    output_exprs = {
        **value_exprs,
        FAILED_FIELDS: f"array_compact(array({failures_sql}))",
    }
    return (
        df.withColumns(arrays)
        .withColumns({name: F.expr(sql) for name, sql in output_exprs.items()})
        .drop(*arrays)
    )
