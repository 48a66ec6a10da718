"""Readers for the declared tables in a folder."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.schema import LEAGUE_TABLES, TEAMS, LeagueTable, Table
from courtside.session import run_concurrently
from courtside.sources.csv_files import FAILED_FIELDS, read_csv
from courtside.sources.filesystem import Folder, literal_path
from courtside.sources.keyed_table import WRITE_VERSION_COLUMN, KeyedTable
from courtside.sources.scratch import materialize
from courtside.sources.store import Snapshot, Store

# The league tables by name.
League = Mapping[str, DataFrame]


def read_tables(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    """Read tables with their declared schemas.

    `folder` either holds a `<name>.parquet`, `<name>.json` or `<name>.csv` (a file, or a folder of them) per table,
    or is a store published by a load, in which case all tables are read from the same version.
    A field that does not match its declared type raises an error.
    """
    store = Store(spark, folder)
    if not store.version:
        source_folder = Folder(spark, folder)
        return [_read_files(spark, source_folder, table) for table in tables]
    stored_dfs = [_read_stored_table(store, table) for table in tables]
    if TEAMS.name in store and "delivery_id" in store.read(TEAMS.name).columns:
        raise ValueError(
            f"{folder} holds one league per delivery; open one of them with read_delivery"
        )
    return [df.select(*table.columns) for table, df in zip(tables, stored_dfs)]


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    return read_tables(spark, folder, table)[0]


def read_table_permissive(
    spark: SparkSession, folder: str, table: Table
) -> tuple[DataFrame, DataFrame | None]:
    """Like `read_table`, but return CSV records with type errors separately so that a load can report them."""
    if _detect_format(Folder(spark, folder), table) == "csv":
        return _split_valid_and_mistyped(spark, f"{folder}/{table.name}.csv", table)
    return read_table(spark, folder, table), None


def has_table(spark: SparkSession, folder: str, table: Table) -> bool:
    """Return whether the table exists in a store or in a folder of files in any supported format."""
    return (
        table.name in Store(spark, folder)
        or _detect_format(Folder(spark, folder), table) is not None
    )


def read_league(
    spark: SparkSession, folder: str, tables: Sequence[LeagueTable] = LEAGUE_TABLES
) -> League:
    return dict(
        zip((table.name for table in tables), read_tables(spark, folder, *tables))
    )


def read_stored_league(snapshot: Snapshot) -> League:
    """Read the six league tables from a store, including any columns added by the load."""
    return {table.name: _read_stored_table(snapshot, table) for table in LEAGUE_TABLES}


def supports_upserts(snapshot: Snapshot, table: Table) -> bool:
    """Return whether the table is stored as a `KeyedTable` on its unique key, as stat lines are after a merge."""
    return (
        table.name in snapshot
        and WRITE_VERSION_COLUMN in snapshot.read(table.name).columns
    )


def read_delivery(snapshot: Snapshot, delivery_id: int) -> League:
    """Read the six league tables of one delivery from a multi-delivery store."""
    tables = read_stored_league(snapshot).items()
    return {
        name: df.filter(df.delivery_id == delivery_id).drop("delivery_id")
        for name, df in tables
    }


def for_each_table(
    spark: SparkSession,
    action: Callable[[LeagueTable], DataFrame],
    tables: Sequence[LeagueTable] = LEAGUE_TABLES,
) -> League:
    """Run an action on several league tables concurrently and return the results by table name."""
    return dict(
        zip((table.name for table in tables), run_concurrently(spark, action, tables))
    )


def _read_stored_table(snapshot: Snapshot, table: Table) -> DataFrame:
    if isinstance(table, LeagueTable) and supports_upserts(snapshot, table):
        return KeyedTable(table.name, table.unique_key).read(snapshot)
    return snapshot.read(table.name)


def _detect_format(folder: Folder, table: Table) -> str | None:
    return next(
        (
            fmt
            for fmt in ("parquet", "json", "csv")
            if folder.contains(f"{table.name}.{fmt}")
        ),
        None,
    )


def _read_files(spark: SparkSession, folder: Folder, table: Table) -> DataFrame:
    fmt = _detect_format(folder, table)
    if fmt is None:
        raise FileNotFoundError(
            f"{folder.path} has no {table.name}.parquet, .json or .csv"
        )
    path = f"{folder.path}/{table.name}.{fmt}"
    if fmt != "csv":
        return spark.read.load(
            literal_path(path), format=fmt, schema=table.schema, mode="FAILFAST"
        )
    valid_df, mistyped_df = _split_valid_and_mistyped(spark, path, table)
    if record := mistyped_df.first():
        raise ValueError(
            f"record {record.record_no} of {record.file} is mistyped: {dict(record[FAILED_FIELDS])}"
        )
    return valid_df


def _split_valid_and_mistyped(
    spark: SparkSession, path: str, table: Table
) -> tuple[DataFrame, DataFrame]:
    df = materialize(
        read_csv(spark, path, table).sortWithinPartitions("file", "record_no")
    )
    is_valid = F.size(FAILED_FIELDS) == 0
    return df.filter(is_valid).select(*table.columns), df.filter(~is_valid)
