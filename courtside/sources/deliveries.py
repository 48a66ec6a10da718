"""Read CSV deliveries as one row per record. Each delivery is a set of six files holding an independent league."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators.frames import create_small_dataframe
from courtside.schema import LEAGUE_TABLES, Table
from courtside.sources.csv_files import file_name_of, parse_records, with_field_indexes
from courtside.sources.csv_records import read_records
from courtside.sources.filesystem import Folder
from courtside.sources.scratch import materialize

# The columns needed to identify and repair a source record.
RECORD_COLUMNS = ("delivery_id", "file_name", "record_no", "record_text")

# Matches the path suffix of a league table's file, or of a part file in a folder of that name.
_TABLE_FILE_PATTERN = f"/({'|'.join(re.escape(file_name_of(table)) for table in LEAGUE_TABLES)})(?:/[^/]+)?$"
_DELIVERY_FOLDER_PATTERN = r"-?\d{1,19}"


def read_league_folder(
    spark: SparkSession, folder: str, tables: Sequence[Table] = LEAGUE_TABLES
) -> DataFrame:
    """Read the records of each `<table>.csv` file in a folder. All of the files must exist."""
    records = read_records(
        spark, *(f"{folder}/{file_name_of(table)}" for table in tables)
    )
    return records.withColumn(
        "file_name", F.regexp_extract("file", _TABLE_FILE_PATTERN, 1)
    )


def read_delivery_folders(
    spark: SparkSession, root: str
) -> tuple[DataFrame, DataFrame]:
    """Return the records of all `<delivery id>/<table>.csv` files, and all delivery ids, including empty deliveries."""
    pattern = f"/({_DELIVERY_FOLDER_PATTERN}){_TABLE_FILE_PATTERN}"
    path_columns = {
        "delivery_id": F.regexp_extract("file", pattern, 1).try_cast("bigint")
    }
    records = read_records(spark, root, matching=pattern).withColumns(path_columns)
    ids = {
        (int(name),)
        for name in Folder(spark, root).names("*")
        if re.fullmatch(_DELIVERY_FOLDER_PATTERN, name)
    }
    return (
        records.withColumn("file_name", F.regexp_extract("file", pattern, 2)),
        create_small_dataframe(spark, ids, "delivery_id bigint"),
    )


def decode(records: DataFrame, table: Table) -> DataFrame:
    """Parse one table's delivered records into typed rows, keeping the source columns and adding `failed_fields`.

    Columns are resolved by name from each file's header (record 0), in any order. Empty and missing fields are null,
    and unknown columns are ignored. Records are parsed independently, so a large file is distributed across tasks.
    """
    return parse_records(with_field_indexes(records, [table]), table)


def decode_league(records: DataFrame) -> dict[str, DataFrame]:
    """Like `decode` for all six tables, using one pass over the headers and one to partition the data records."""
    if "file" in records.columns:
        # Materialize first; otherwise extracting the headers would reassemble the records from lines a second time.
        indexed_df = with_field_indexes(_materialize_by_table(records), LEAGUE_TABLES)
    else:
        indexed_df = materialize(
            with_field_indexes(records, LEAGUE_TABLES), partition_by="file_name"
        )
    return {
        table.name: parse_records(
            indexed_df.filter(indexed_df.file_name == file_name_of(table)), table
        )
        for table in LEAGUE_TABLES
    }


def _materialize_by_table(records: DataFrame) -> DataFrame:
    """Materialize records so that filtering for headers, or for one table's data records, uses partition pruning."""
    is_header = F.col("record_no") == 0
    partition = F.col("part")
    tagged = records.withColumn(
        "part", F.when(is_header, "headers").otherwise(F.col("file_name"))
    )
    materialized = materialize(tagged, partition_by="part")
    headers = materialized.filter((partition == "headers") & is_header)
    data_records = materialized.filter(
        (partition != "headers") & ~is_header
    ).withColumn("file_name", partition)
    return headers.union(data_records).drop("part")
