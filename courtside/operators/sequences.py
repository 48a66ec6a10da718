"""Running aggregates over ordered groups of any size.

A regular window processes an entire group in one task. This module range-partitions by the group and sort
columns instead, splitting large groups into consecutive slices. A window runs within each slice, and the last
row of each slice provides the partial aggregate to carry into later slices. Only a slice's first group can
start in an earlier slice, so at most one row per shuffle partition is carried over.

`order_by` must uniquely order the rows of a group. The slices are materialized to shared storage because
range boundaries are sampled and would change on recomputation.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from courtside.operators.frames import create_small_dataframe
from courtside.operators.joins import lookup_join
from courtside.operators.ranking import SortOrder
from courtside.sources.scratch import checkpoint, materialize

_SLICE = "_slice"
_IS_SLICE_END = "_ends_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """Defines how to compute a running aggregate from per-slice partial results."""

    # Computes the partial aggregate, given a window over the slice's rows.
    within: Callable[[WindowSpec], Column]
    # Computes a slice's carry-over, given the partial aggregate and a window over the group's last row in each slice.
    carry: Callable[[Column, WindowSpec], Column]
    # Merges the carry-over (null in a group's first slice) and the partial aggregate into the final value.
    combine: Callable[[Column, Column], Column]


def total(value: Column | str) -> RunningAggregate:
    """Build a cumulative sum of a non-null value, including the current row."""
    return RunningAggregate(
        within=lambda window: F.sum(value).over(_frame_through_current_row(window)),
        carry=lambda subtotal, carry_window: F.sum(subtotal).over(
            _frame_before_current_row(carry_window)
        ),
        combine=lambda carry_over, subtotal: F.zeroifnull(carry_over) + subtotal,
    )


def preceding_max(value: Column | str) -> RunningAggregate:
    """Build a running maximum over the preceding rows. The result is null if they have no non-null value."""
    return RunningAggregate(
        within=lambda window: F.max(value).over(_frame_before_current_row(window)),
        carry=lambda partial_max, carry_window: F.max(
            F.greatest(partial_max, value)
        ).over(_frame_before_current_row(carry_window)),
        combine=F.greatest,
    )


def moving_average(value: Column | str, window_size: int) -> RunningAggregate:
    """Build a moving average of a non-null value over the current row and up to `window_size - 1` preceding rows."""

    def combine(carry_over: Column, values: Column) -> Column:
        recent_values = F.slice(
            F.reverse(F.coalesce(F.concat(carry_over, values), values)), 1, window_size
        )
        return F.aggregate(recent_values, F.lit(0.0), lambda acc, x: acc + x) / F.size(
            recent_values
        )

    return RunningAggregate(
        within=lambda window: F.collect_list(value).over(
            window.rowsBetween(1 - window_size, 0)
        ),
        carry=lambda values, carry_window: F.flatten(
            F.collect_list(values).over(carry_window.rowsBetween(-window_size, -1))
        ),
        combine=combine,
    )


def run_number(*columns: str) -> RunningAggregate:
    """Build a run counter that starts at 1 and increments whenever any of `columns` differs from the previous row."""
    value = F.struct(*columns)

    def within(window: WindowSpec) -> Column:
        starts_run = ~value.eqNullSafe(F.lag(value).over(window))
        frame = _frame_through_current_row(window)
        return F.struct(
            F.count_if(starts_run).over(frame).alias("runs"),
            F.first(value).over(frame).alias("head"),
        )

    def carry(summary: Column, carry_window: WindowSpec) -> Column:
        # A run that spans a slice boundary is counted in both slices, so subtract the duplicate.
        continues_run = (
            summary["head"].eqNullSafe(F.lag(value).over(carry_window)).cast("bigint")
        )
        return (
            F.sum(summary["runs"] - continues_run).over(
                _frame_through_current_row(carry_window)
            )
            - summary["runs"]
        )

    return RunningAggregate(
        within,
        carry,
        combine=lambda carry_over, summary: F.zeroifnull(carry_over) + summary["runs"],
    )


def running(
    df: DataFrame,
    group: Sequence[str],
    order_by: SortOrder,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add a per-group running aggregate column for each keyword argument. Null group keys form their own group."""
    slice_window = Window.partitionBy(_SLICE, *group).orderBy(*order_by)
    sliced = materialize(
        df.repartitionByRange(*group, *order_by)
        .withColumn(_SLICE, F.spark_partition_id())
        .withColumns(
            {
                name: aggregate.within(slice_window)
                for name, aggregate in aggregates.items()
            }
        )
        .withColumn(_IS_SLICE_END, F.lead(_SLICE).over(slice_window).isNull())
    )

    carry_window = Window.partitionBy(*group).orderBy(_SLICE)
    carry_columns = [
        aggregate.carry(F.col(name), carry_window).alias(name)
        for name, aggregate in aggregates.items()
    ]
    carry_df = (
        sliced.filter(_IS_SLICE_END)
        .withColumns(
            {
                "_carried": F.struct(*carry_columns),
                "_previous_slice": F.lag(_SLICE).over(carry_window),
            }
        )
        .filter(F.isnotnull("_previous_slice"))
        .select(_SLICE, *group, "_carried")
    )
    return (
        lookup_join(
            sliced, F.broadcast(carry_df), [_SLICE, *group], "left", match_nulls=True
        )
        .withColumns(
            {
                name: aggregates[name].combine(F.col(f"_carried.{name}"), F.col(name))
                for name in aggregates
            }
        )
        .drop(_SLICE, _IS_SLICE_END, "_carried")
    )


def number_rows(
    df: DataFrame, order_by: SortOrder, output_column: str, per: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive 1-based row numbers, per group or globally. Global numbering also sorts the rows."""
    if per:
        return running(df, per, order_by, **{output_column: total(F.lit(1))})

    # Global numbering needs no window: these ids are already consecutive within each sorted partition.
    sliced = checkpoint(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                _SLICE: F.spark_partition_id(),
                output_column: F.monotonically_increasing_id(),
            }
        )
    )
    slice_stats = sorted(
        sliced.groupBy(_SLICE).agg(F.min(output_column), F.count("*")).collect()
    )
    start_numbers = accumulate(
        (row_count for _, _, row_count in slice_stats), initial=1
    )
    offsets = create_small_dataframe(
        df.sparkSession,
        [
            (slice_no, start - first_id)
            for (slice_no, first_id, _), start in zip(slice_stats, start_numbers)
        ],
        f"{_SLICE} int, _shift bigint",
    )
    numbered = sliced.join(F.broadcast(offsets), _SLICE).withColumn(
        output_column, F.col(output_column) + F.col("_shift")
    )
    return numbered.drop(_SLICE, "_shift")


def _frame_through_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _frame_before_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
