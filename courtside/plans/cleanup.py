"""Filter unvalidated league tables so they satisfy every data quality rule. Values and ids are never modified."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.frames import union_all
from courtside.plans.loading import QUARANTINE, load_valid_rows, get_rejected_rows
from courtside.quality.rules import find_invalid_ids
from courtside.quality.screening import deduplicate_by_id_order, validate_rows
from courtside.schema import LEAGUE_TABLES, TEAMS, LeagueTable
from courtside.sources.store import Store
from courtside.sources.tables import League

PUBLISHED = "published"


def clean_league(league: League, store: Store) -> DataFrame:
    """Publish valid rows, quarantine rejected rows in full, and return stored row counts by table, id and outcome.

    Deduplication on a unique key keeps the row with the highest id, treating it as a correction. Teams keep the
    lowest id instead, because an abbreviation belongs to the first team that used it.
    """

    def validate_and_deduplicate(
        table: LeagueTable, parent_tables: League
    ) -> DataFrame:
        df = league[table.name]
        invalid_ids = find_invalid_ids({**parent_tables, table.name: df}, [table])
        return deduplicate_by_id_order(
            table,
            validate_rows(table, df, parent_tables, ids=invalid_ids),
            invalid_ids,
            reverse=table is TEAMS,
        )

    with store.publishing() as txn:
        quarantine = txn.replace(
            QUARANTINE,
            get_rejected_rows(load_valid_rows(txn, validate_and_deduplicate)),
        )

    def get_published_outcomes(table: LeagueTable) -> DataFrame:
        df = store.read(table.name).select(
            F.lit(table.name), table.primary_key, F.lit(PUBLISHED), F.lit(1)
        )
        return df.toDF("table_name", "row_id", "outcome", "row_count")

    rejected = quarantine.groupBy(
        "table_name", "row_id", quarantine.reason.alias("outcome")
    )
    return union_all(
        [
            rejected.agg(F.sum("copies").alias("row_count")),
            *map(get_published_outcomes, LEAGUE_TABLES),
        ]
    )
