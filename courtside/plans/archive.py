"""JSON Lines archive of the raw game log, partitioned by league, season and season type."""

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.arithmetic import nan_to_null
from courtside.operators.frames import create_small_dataframe
from courtside.schema import GAME_LOG
from courtside.sources.filesystem import Folder, literal_path
from courtside.sources.store import Store

ARCHIVE_TABLE = "game_log_archive"
_PARTITION_COLUMNS = ("league_id", "season", "season_type")
# Spark's default timestamp format truncates to milliseconds.
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def write_archive(game_log: DataFrame, store: Store) -> None:
    """Archive game log rows, replacing only the partitions present in the input."""
    # Rebalancing writes a small season to one file and spreads a large one across many tasks.
    df = game_log.withColumn("pts", nan_to_null(F.col("pts"))).hint(
        "rebalance", *_PARTITION_COLUMNS
    )
    with store.publishing() as txn:
        df.write.options(**_JSON_OPTIONS).partitionBy(*_PARTITION_COLUMNS).json(
            txn.add_folder(ARCHIVE_TABLE, df.schema)
        )


def read_archive_partition(
    store: Store, league_id: str, season: str, season_type: str
) -> DataFrame:
    """Read the latest archived rows for a league, season and season type without scanning other partitions."""
    partition_spec = dict(zip(_PARTITION_COLUMNS, (league_id, season, season_type)))
    for version_path in reversed(store.folders(ARCHIVE_TABLE)):
        if partition_path := _find_partition(store, version_path, partition_spec):
            reader = store.spark.read.schema(GAME_LOG.schema).options(
                mode="FAILFAST", **_JSON_OPTIONS
            )
            partition_columns = {
                column: F.lit(value) for column, value in partition_spec.items()
            }
            return reader.json(literal_path(partition_path)).withColumns(
                partition_columns
            )
    return create_small_dataframe(store.spark, [], GAME_LOG.schema)


def _find_partition(
    store: Store, path: str, partition_spec: dict[str, str]
) -> str | None:
    for column, value in partition_spec.items():
        # Spark percent-encodes special characters in paths and writes empty strings to the Hive default partition.
        dir_names = {
            unquote(dir_name): dir_name
            for dir_name in Folder(store.spark, path).names(f"{column}=*")
        }
        dir_name = dir_names.get(f"{column}={value or '__HIVE_DEFAULT_PARTITION__'}")
        if dir_name is None:
            return None
        path = f"{path}/{dir_name}"
    return path
