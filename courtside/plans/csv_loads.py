"""Load league tables from CSV, either from one folder of six files or from a batch of deliveries.

Each delivery is an independent league. Deliveries are loaded together into tables with a `delivery_id` column, so the
number of Spark jobs does not grow with the number of deliveries.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.joins import lookup_join, with_match_flag
from courtside.plans.loading import (
    LOAD_REPORT,
    QUARANTINE,
    VIOLATIONS,
    load_valid_rows,
    load_all_or_nothing,
    union_with_table_name,
    count_rows_by_table,
    write_league,
)
from courtside.quality.rules import violations
from courtside.quality.screening import deduplicate_keep_first, is_loaded, validate_rows
from courtside.schema import LeagueTable
from courtside.sources.deliveries import (
    RECORD_COLUMNS,
    decode,
    decode_league,
    read_league_folder,
)
from courtside.sources.scratch import materialize
from courtside.sources.store import Store
from courtside.sources.tables import League, for_each_table

DELIVERY_KEY = ("delivery_id",)


def load_folder(folder: str, store: Store) -> DataFrame:
    """Replace the stored league with the six `<table>.csv` files in `folder`, only if every record is valid."""

    def parse_table(table: LeagueTable) -> DataFrame:
        # Read each table's files separately to avoid having to split the combined records by table.
        return materialize(
            decode(read_league_folder(store.spark, folder, [table]), table).drop(
                "record_text"
            )
        )

    return load_all_or_nothing(for_each_table(store.spark, parse_table), store)


def rebuild_deliveries(
    records: DataFrame, store: Store, delivery_ids: DataFrame | None = None
) -> DataFrame:
    """Load fully valid deliveries, write the violations of the rest, and return a load report covering all of them.

    `delivery_ids` lists every delivery and is only required if some deliveries have no records.
    """
    parsed_tables = _parse_league_records(records)
    with store.publishing() as txn:
        violations_df = txn.replace(
            VIOLATIONS, violations(parsed_tables, DELIVERY_KEY, locate_by=["record_no"])
        )
        rejected_ids = materialize(violations_df.select(*DELIVERY_KEY).distinct())
        accepted_tables = {
            name: lookup_join(df, rejected_ids, DELIVERY_KEY, "left_anti")
            for name, df in parsed_tables.items()
        }
        counts = count_rows_by_table(
            (
                records.select(*DELIVERY_KEY).distinct()
                if delivery_ids is None
                else delivery_ids
            ),
            records=union_with_table_name(parsed_tables, *DELIVERY_KEY),
            bad_records=violations_df.filter("first_of_row"),
            rows_loaded=union_with_table_name(
                write_league(txn, accepted_tables, DELIVERY_KEY), *DELIVERY_KEY
            ),
        )
        report = with_match_flag(counts, rejected_ids, "rejected").select(
            *DELIVERY_KEY,
            "table_name",
            "records",
            "bad_records",
            (~F.col("rejected")).alias("accepted"),
            "rows_loaded"
        )
        return txn.replace(LOAD_REPORT, report)


def quarantine_deliveries(records: DataFrame, store: Store) -> DataFrame:
    """Load each delivery's valid records, quarantine the rest with their raw text, and return counts by outcome.

    Records with the same key are deduplicated by keeping the first one in the file.
    """
    parsed_tables = decode_league(records)

    def validate_and_deduplicate(
        table: LeagueTable, parent_tables: League
    ) -> DataFrame:
        validated = validate_rows(
            table, materialize(parsed_tables[table.name]), parent_tables, DELIVERY_KEY
        )
        return deduplicate_keep_first(
            table, validated, F.col("record_no"), DELIVERY_KEY
        )

    with store.publishing() as txn:
        outcomes = union_with_table_name(
            load_valid_rows(txn, validate_and_deduplicate, DELIVERY_KEY),
            *RECORD_COLUMNS,
            "outcome"
        )
        txn.replace(QUARANTINE, outcomes.filter(~is_loaded()))
        report = outcomes.groupBy(*DELIVERY_KEY, "table_name", "outcome").agg(
            F.count("*").alias("records")
        )
        return txn.replace(LOAD_REPORT, report)


def _parse_league_records(records: DataFrame) -> League:
    parsed_tables = decode_league(records)
    return for_each_table(
        records.sparkSession,
        lambda table: materialize(parsed_tables[table.name].drop("record_text")),
    )
