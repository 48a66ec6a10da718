"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from courtside.operators.frames import create_small_dataframe
from courtside.sources.filesystem import Folder, TemporaryFolder, literal_path

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"

_scoped_temp_folders: ContextVar[list[TemporaryFolder]] = ContextVar("made_in_block")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`.

    Where that is unset, a single-machine session gets a temporary folder. A cluster gets an error, because
    its executors could not read each other's local files.
    """
    context = spark.sparkContext
    folder = (
        spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None) or context.getCheckpointDir()
    )
    if folder:
        return folder
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_CONFIG_KEY} to a folder that every executor can reach"
        )
    context.setCheckpointDir(
        TemporaryFolder(spark, Path(tempfile.gettempdir()).as_uri()).path
    )
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder on shared storage, deleted when the application or a `passing_scratch` block exits."""
    return _create_temp_folder(spark).path


@contextmanager
def passing_scratch() -> Iterator[None]:
    """Delete scratch folders created inside the block on exit, so that long-running jobs do not accumulate them."""
    temp_folders: list[TemporaryFolder] = []
    token = _scoped_temp_folders.set(temp_folders)
    try:
        yield
    finally:
        _scoped_temp_folders.reset(token)
        for folder in temp_folders:
            folder.remove()


def materialize(
    df: DataFrame, partition_by: str | None = None, compression: str | None = None
) -> DataFrame:
    """Write `df` to a scratch Parquet table and read it back, truncating its lineage.

    Parquet allows column and partition pruning downstream, and lets Spark choose join strategies from the actual size.
    A checkpoint would propagate a size estimate instead, whose error compounds with every iteration of a loop.
    """
    return _write_and_read_back(
        df,
        create_scratch_folder(df.sparkSession),
        partitionBy=partition_by,
        compression=compression,
    )


def materialize_partitions(
    df: DataFrame, partition_by: str, values: Iterable[str]
) -> dict[str, DataFrame]:
    """Like `materialize`, but return one DataFrame per partition value. The `values` must not need path escaping.

    Spark would plan a filter on a single table using the full table size. Reading partitions separately gives it
    each partition's actual size, and lets it eliminate joins with empty partitions.
    """
    spark = df.sparkSession
    schema = df.drop(partition_by).schema
    folder = Folder(spark, f"{create_scratch_folder(spark)}/rows")
    empty_df = create_small_dataframe(spark, [], schema.toDDL())
    df.write.parquet(folder.path, partitionBy=partition_by)

    def read_partition(partition: str) -> DataFrame:
        if not folder.contains(partition):
            return empty_df
        return spark.read.schema(schema).parquet(
            literal_path(f"{folder.path}/{partition}")
        )

    return {value: read_partition(f"{partition_by}={value}") for value in values}


class IterationCheckpointer:
    """Materializes each iteration of a loop, deleting the previous result once the new one is written."""

    def __init__(self) -> None:
        self._folder: TemporaryFolder | None = None

    def store(self, df: DataFrame) -> DataFrame:
        previous_folder, self._folder = self._folder, _create_temp_folder(
            df.sparkSession
        )
        materialized = _write_and_read_back(df, self._folder.path)
        if previous_folder:
            previous_folder.remove()
        return materialized


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared folder. Unlike `materialize`, this preserves partitioning and row order."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return df.checkpoint()


def _create_temp_folder(spark: SparkSession) -> TemporaryFolder:
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    _scoped_temp_folders.get([]).append(folder)
    return folder


def _write_and_read_back(
    df: DataFrame, folder: str, **options: str | None
) -> DataFrame:
    df.write.parquet(f"{folder}/rows", **options)
    return df.sparkSession.read.schema(df.schema).parquet(
        literal_path(f"{folder}/rows")
    )
