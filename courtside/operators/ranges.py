"""Range predicates that enable data skipping when scanning a sorted table for a set of keys."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUM_BUCKETS = 4096
_MAX_RANGES = 32

Ranges = list[tuple[int, int]]


def compute_covering_ranges(df: DataFrame, key: str) -> Ranges:
    """Return up to `_MAX_RANGES` inclusive ranges covering an integer column's values, excluding the widest gaps.

    With a single min-to-max range, one outlier would force a scan of everything in between.
    """
    min_key, max_key = df.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return []
    bucket_width = (max_key - min_key) // _NUM_BUCKETS + 1
    bucket_stats = (
        df.filter(F.isnotnull(key))
        .groupBy(F.expr(f"`{key}` div {bucket_width}"))
        .agg(F.min(key), F.max(key))
    )
    bucket_ranges = sorted((low, high) for _, low, high in bucket_stats.collect())
    gaps = [
        (end, start)
        for (_, end), (start, _) in pairwise(bucket_ranges)
        if start - end > bucket_width
    ]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
    bounds = [min_key, *sorted(bound for gap in widest_gaps for bound in gap), max_key]
    return list(zip(bounds[::2], bounds[1::2]))


def in_ranges(key: str, ranges: Ranges, margin: int = 0) -> Column:
    """Return a predicate testing whether `key` is within `margin` of any range. Supports Parquet filter pushdown."""
    predicates = [
        f"`{key}` BETWEEN {low - margin} AND {high + margin}" for low, high in ranges
    ]
    return F.expr(" OR ".join(predicates or ["false"]))
