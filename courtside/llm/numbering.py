"""Consecutive ranks within arbitrarily large groups, for rows ordered by a uniformly distributed fraction."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.documents import get_unused_column_name
from courtside.session import get_shuffle_partitions

_CELLS_PER_PARTITION = 2


def rank_by_fraction(
    df: DataFrame,
    group: Column,
    fraction: Column,
    tiebreakers: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add a struct column `output_col` with the row's zero-based `rank` in its group and the group's `total` row count.

    Rows are ordered by `fraction`, which lies in [0, 1], and then by `tiebreakers`. Each group is split into equal-width
    buckets (cells), so a skewed group is still distributed across all tasks. The rank is the row's position in its cell
    plus the row count of the preceding cells. No sampling is involved, so ranks are deterministic across task retries.
    Null group keys form their own group.
    """
    cell_col = get_unused_column_name(df, "cell")
    stats_col = get_unused_column_name(df, "earlier")
    cell_index = F.floor(
        fraction * (_CELLS_PER_PARTITION * get_shuffle_partitions(df.sparkSession))
    )
    df = df.withColumn(
        cell_col, F.struct(group.alias("group"), cell_index.alias("step"))
    )

    group_window = Window.partitionBy(F.col(cell_col)["group"])
    preceding_rows = F.sum("count").over(
        group_window.orderBy(F.col(cell_col)["step"])
    ) - F.col("count")
    cell_stats = F.struct(
        preceding_rows.alias("rows"), F.sum("count").over(group_window).alias("total")
    )
    cell_stats_df = (
        df.groupBy(cell_col).count().select(cell_col, cell_stats.alias(stats_col))
    )

    rank_in_cell = (
        F.row_number().over(
            Window.partitionBy(cell_col).orderBy(fraction, *tiebreakers)
        )
        - 1
    )
    rank_struct = F.struct(
        (F.col(stats_col)["rows"] + rank_in_cell).alias("rank"),
        F.col(stats_col)["total"].alias("total"),
    )
    return (
        df.join(cell_stats_df, cell_col)
        .withColumn(output_col, rank_struct)
        .drop(cell_col, stats_col)
    )
