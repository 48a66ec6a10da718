"""Data integrity audit for a stored league."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.frames import union_all
from courtside.quality.rules import get_applicable_rules, violations
from courtside.schema import LEAGUE_TABLES, LeagueTable
from courtside.sources.store import Store
from courtside.sources.tables import League

AUDIT_VIOLATIONS = "audit_violations"


def audit_league(league: League, store: Store) -> DataFrame:
    """Write all rule violations and return the counts of checked and invalid rows per table and rule."""
    with store.publishing() as txn:
        violations_df = txn.replace(
            AUDIT_VIOLATIONS, violations(league).select("table_name", "rule", "row_id")
        )

    def count_checked_rows(table: LeagueTable) -> DataFrame:
        row_count_df = league[table.name].agg(F.count("*").alias("rows_checked"))
        rule = F.explode(F.lit(get_applicable_rules(table))).alias("rule")
        return row_count_df.select(
            F.lit(table.name).alias("table_name"), rule, "rows_checked"
        )

    violation_counts = violations_df.groupBy("table_name", "rule").agg(
        F.count("*").alias("bad_rows")
    )
    return (
        union_all(map(count_checked_rows, LEAGUE_TABLES))
        .join(violation_counts, ["table_name", "rule"], "left")
        .fillna(0)
    )
