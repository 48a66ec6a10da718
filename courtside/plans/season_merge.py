"""Merge an imported season into a stored league, across all six tables at once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.logic import any_of
from courtside.operators.frames import columns_or_nulls, union_all
from courtside.operators.sequences import number_rows
from courtside.plans.loading import VIOLATIONS
from courtside.quality.rules import violations
from courtside.schema import LEAGUE_TABLES, LINES, SEASON_METRICS, LeagueTable
from courtside.sources.scratch import materialize
from courtside.sources.store import Draft, Store
from courtside.sources.tables import League, for_each_table, read_stored_league

MERGE_LOG = "merge_log"
IMPORT_QUARANTINE = "import_quarantine"
KEPT = "kept"
INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"

# Surrogate ids in these tables restart at 1 on every import, so rows are matched on their unique key instead.
_SURROGATE_KEY_TABLES = (LINES, SEASON_METRICS)
_OUTPUT_COLUMN_TYPES = dict.fromkeys(
    ["team_id", "player_id", "game_id", "points"], "bigint"
)


def merge_league(
    imported: League, store: Store, set_aside: DataFrame | None = None
) -> bool:
    """Upsert six validated tables into the store unless the result would violate a rule; return True if applied.

    Matched rows take the imported values and keep their stored ids. New stat lines and metrics get sequential ids
    after the maximum stored id. The violations, the merge log (one action per imported row, empty if the merge is
    rejected) and the import's quarantined rows (`set_aside`) are published either way.
    """
    stored = read_stored_league(store)
    changes = for_each_table(
        store.spark,
        lambda table: _build_change_set(
            table, stored[table.name], imported[table.name]
        ),
    )

    def get_changes(table: LeagueTable, *actions: str) -> DataFrame:
        return (
            changes[table.name]
            .filter(F.col("action").isin(*actions))
            .select(*table.columns)
        )

    updated_ids = for_each_table(
        store.spark,
        lambda table: materialize(
            get_changes(table, UPDATED).select(table.primary_key)
        ),
    )
    is_append_only = {name: ids.isEmpty() for name, ids in updated_ids.items()}

    def apply_changes(table: LeagueTable) -> DataFrame:
        retained_df = stored[table.name]
        if not is_append_only[table.name]:
            retained_df = retained_df.join(
                updated_ids[table.name], table.primary_key, "left_anti"
            )
        return retained_df.select(*table.columns).union(
            get_changes(table, UPDATED, INSERTED)
        )

    def write_table(table: LeagueTable, draft: Draft) -> DataFrame:
        # A new season usually only inserts rows, so appending avoids rewriting the files of earlier seasons.
        if stored[table.name].columns == table.columns and is_append_only[table.name]:
            return draft.append(table.name, get_changes(table, INSERTED))
        return draft.replace(table.name, apply_changes(table))

    def build_merge_log(table: LeagueTable) -> DataFrame:
        log_df = changes[table.name].select(
            F.lit(table.name), table.primary_key, "imported_id", "action"
        )
        return log_df.toDF("table_name", "row_id", "imported_id", "action")

    with store.publishing() as draft:
        violations_df = draft.replace(
            VIOLATIONS,
            violations({table.name: apply_changes(table) for table in LEAGUE_TABLES}),
        )
        if is_valid := violations_df.isEmpty():
            for_each_table(store.spark, lambda table: write_table(table, draft))
        draft.replace(
            MERGE_LOG,
            union_all(map(build_merge_log, LEAGUE_TABLES)).filter(F.lit(is_valid)),
        )
        if set_aside is not None:
            draft.replace(IMPORT_QUARANTINE, set_aside)
    return is_valid


def read_merge_results(store: Store) -> DataFrame:
    """Return every stored row's table name, id and main columns, with its action from the latest merge."""
    league_df = union_all(
        stored_df.select(
            F.lit(table.name).alias("table_name"),
            F.col(table.primary_key).alias("row_id"),
            *columns_or_nulls(stored_df, _OUTPUT_COLUMN_TYPES),
        )
        for table, stored_df in zip(LEAGUE_TABLES, read_stored_league(store).values())
    )
    log_df = store.read(MERGE_LOG)
    # Rows outside their table's logged id range were not touched by the merge, so they can skip the join.
    # Both filters are simple comparisons, so each scan can skip files that contain no matching ids.
    id_ranges = (
        log_df.groupBy("table_name").agg(F.min("row_id"), F.max("row_id")).collect()
    )
    range_filters = [
        (F.col("table_name") == name) & F.col("row_id").between(low, high)
        for name, low, high in id_ranges
    ]
    in_range = any_of([F.lit(False), *range_filters])
    out_of_range_df = league_df.filter(~in_range | F.isnull("row_id"))
    result_df = league_df.filter(in_range).join(
        log_df, ["table_name", "row_id"], "left"
    )
    result_df = result_df.unionByName(out_of_range_df, allowMissingColumns=True).fillna(
        {"action": KEPT}
    )
    return result_df.select(
        "table_name", "row_id", "imported_id", "action", *_OUTPUT_COLUMN_TYPES
    )


def _build_change_set(
    table: LeagueTable, stored_df: DataFrame, imported_df: DataFrame
) -> DataFrame:
    """Return the imported rows with their final ids, original `imported_id` and merge `action`."""
    id_column = table.primary_key
    values = F.struct(*table.columns[1:])
    join_keys = (
        list(table.unique_key) if table in _SURROGATE_KEY_TABLES else [id_column]
    )
    # Join only the key columns first. When few keys match, this avoids shuffling the full rows of either table.
    matched_keys = materialize(
        imported_df.select(*join_keys).join(
            stored_df.select(*join_keys).hint("merge"), join_keys, "left_semi"
        )
    )
    existing_df = stored_df.join(matched_keys, join_keys, "left_semi").select(
        *join_keys, F.col(id_column).alias("old_id"), values.alias("old")
    )
    action = (
        F.when(F.isnull("old_id"), INSERTED)
        .when(values == F.col("old"), UNCHANGED)
        .otherwise(UPDATED)
    )
    changes_df = imported_df.join(materialize(existing_df), join_keys, "left")
    changes_df = materialize(
        changes_df.withColumns(
            {"imported_id": F.col(id_column), "action": action}
        ).drop("old")
    )
    if table not in _SURROGATE_KEY_TABLES:
        return changes_df
    max_id = stored_df.agg(F.zeroifnull(F.max(id_column))).first()[0]
    inserts_df = number_rows(
        changes_df.filter(F.isnull("old_id")).drop(id_column),
        ["imported_id"],
        id_column,
    )
    matched_df = changes_df.filter(F.isnotnull("old_id")).withColumn(
        id_column, F.col("old_id")
    )
    return matched_df.unionByName(
        inserts_df.withColumns(
            {id_column: F.col(id_column) + max_id, "action": F.lit(INSERTED)}
        )
    )
