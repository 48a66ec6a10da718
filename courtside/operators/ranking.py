"""Top-N selection and deduplication per group. Each task prunes its own rows before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SortOrder = Sequence[Column | str]

_ROW_NO = "_row_no"


def get_latest_records(
    df: DataFrame, key_columns: Sequence[str], *order_by: str
) -> DataFrame:
    """Return the latest row per key according to `order_by`. Nulls sort lowest; tied rows must be exact duplicates."""
    return _filter_by_row_number(
        df, [F.desc(column) for column in order_by], 1, key_columns
    ).drop(_ROW_NO)


def get_earliest_records(
    df: DataFrame, key_columns: Sequence[str], *order_by: str
) -> DataFrame:
    """Return the first row per key according to `order_by`. Nulls sort lowest; tied rows must be exact duplicates."""
    return _filter_by_row_number(df, order_by, 1, key_columns).drop(_ROW_NO)


def get_top_n(
    df: DataFrame, order_by: SortOrder, limit: int, per: Sequence[str] = ()
) -> DataFrame:
    """Return the first `limit` rows, overall or per group, with a 1-based row number in `place`."""
    if not per:
        # Limit first so the unpartitioned window, which Spark warns about, only processes `limit` rows.
        df = df.orderBy(*order_by).limit(limit)
    return (
        _filter_by_row_number(df, order_by, limit, per)
        .withColumn("place", F.col(_ROW_NO).cast("bigint"))
        .drop(_ROW_NO)
    )


def _filter_by_row_number(
    df: DataFrame, order_by: SortOrder, limit: int, per: Sequence[str]
) -> DataFrame:
    # Spark optimizes a filter on the unmodified row number into a window group limit before and after the shuffle.
    row_no = F.row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    return df.withColumn(_ROW_NO, row_no).filter(f"{_ROW_NO} <= {limit:d}")
