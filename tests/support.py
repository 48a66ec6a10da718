"""Helpers for building small test inputs and comparing results."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from courtside import schema
from courtside.operators.frames import create_small_dataframe
from courtside.schema import Table
from courtside.sources.store import Draft

ALL_TABLES = (
    *schema.LEAGUE_TABLES,
    schema.CSV_RECORDS,
    schema.FEED_RESPONSES,
    schema.TEAM_DIRECTORY,
    schema.GAME_LOG,
    schema.BOX_V3,
    schema.BOX_V2,
    schema.PLAYER_PROFILES,
)
ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_dataframe(
    spark: SparkSession, table: Table, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with the table's schema. Columns missing from a row are null."""
    return create_small_dataframe(
        spark,
        [[row.get(column) for column in table.columns] for row in rows],
        table.schema,
    )


def write_parquet_file(path: Path, table: Table, rows: Iterable[Mapping]) -> None:
    arrow_schema = pa.schema(
        [(column, ARROW_TYPES[sql_type]) for column, sql_type in table.types.items()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), arrow_schema), path)


def write_tables(folder: Path, rows_by_table: Mapping[Table, Iterable[Mapping]]) -> str:
    """Write every declared table as Parquet and return the folder path. Omitted tables are written empty."""
    for table in ALL_TABLES:
        write_parquet_file(
            folder / f"{table.name}.parquet", table, rows_by_table.get(table, [])
        )
    return str(folder)


def query_duckdb(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            connection.read_parquet(f"{folder}/{table.name}.parquet").create_view(
                table.name
            )
        return connection.sql(sql).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving row order and optionally selecting columns."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(
        zip(*(table[column].to_pylist() for column in columns or table.column_names))
    )


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that two multisets of rows are equal, comparing floats within the tolerance."""

    def sort_key(row: tuple) -> tuple[str, list[float]]:
        exact_values = [0.0 if isinstance(value, float) else value for value in row]
        return repr(exact_values), [value for value in row if isinstance(value, float)]

    def approx_if_float(value: object) -> object:
        return (
            pytest.approx(value, rel=tolerance, abs=tolerance)
            if isinstance(value, float)
            else value
        )

    assert sorted(actual, key=sort_key) == [
        tuple(map(approx_if_float, row)) for row in sorted(expected, key=sort_key)
    ]


def get_executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Run a query and count the rows output by its Parquet scans, excluding rows pruned by data skipping."""

    def sum_scan_rows(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_scan_rows(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_scan_rows(node.plan())
        if node.nodeName().startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        return sum(
            sum_scan_rows(node.children().apply(index))
            for index in range(node.children().size())
        )

    df.collect()
    return sum_scan_rows(df._jdf.queryExecution().executedPlan())


class Exchange(NamedTuple):
    is_broadcast: bool
    columns: list[str]
    rows: int


@contextmanager
def recorded_exchanges() -> Iterator[list[Exchange]]:
    """Record the shuffle and broadcast exchanges of every Parquet write in the block."""
    exchanges = []
    original_write = DataFrameWriter.parquet

    def find_exchanges(node) -> Iterator[Exchange]:
        node_name = node.nodeName()
        if node_name == "AdaptiveSparkPlan":
            yield from find_exchanges(node.executedPlan())
        elif node_name.endswith("QueryStage"):
            yield from find_exchanges(node.plan())
        elif node_name in ("Exchange", "BroadcastExchange"):
            row_count = (
                node.metrics()
                .apply(
                    "shuffleRecordsWritten"
                    if node_name == "Exchange"
                    else "numOutputRows"
                )
                .value()
            )
            yield Exchange(
                node_name != "Exchange", list(node.schema().fieldNames()), row_count
            )
        for index in range(node.children().size()):
            yield from find_exchanges(node.children().apply(index))

    def record_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        writer._df.collect()
        exchanges.extend(
            list(find_exchanges(writer._df._jdf.queryExecution().executedPlan()))
        )
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_and_write)
        yield exchanges


@contextmanager
def recorded_passes(spark: SparkSession) -> Iterator[list[DataFrame]]:
    """Record every DataFrame that is written to Parquet or checkpointed in the block."""
    recorded_dfs = []
    dataframe_class = type(spark.range(0))
    original_write = DataFrameWriter.parquet
    original_checkpoint = dataframe_class.checkpoint

    def record_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        recorded_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_and_write)
        patch.setattr(
            dataframe_class,
            "checkpoint",
            lambda df: recorded_dfs.append(df) or original_checkpoint(df),
        )
        yield recorded_dfs


def count_file_scans(recorded_dfs: Iterable[DataFrame], source_df: DataFrame) -> int:
    """Count the recorded DataFrames that read any input file of `source_df`."""
    source_files = set(source_df.inputFiles())
    return sum(not source_files.isdisjoint(df.inputFiles()) for df in recorded_dfs)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]):
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def stopped_before_writing(table_name: str):
    """Inject an InterruptedError just before the table is written, and assert that the block raises it."""
    original_add_folder = Draft.add_folder

    def interrupt_or_add_folder(draft: Draft, name: str, *args):
        if name == table_name:
            raise InterruptedError
        return original_add_folder(draft, name, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Draft, "add_folder", interrupt_or_add_folder)
        yield
