"""Helpers for combining boolean column expressions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def all_not_null(*columns: str) -> Column:
    """Return whether all given columns are non-null. Unlike `dropna`, this predicate is pushed down to the Parquet scan."""
    return F.expr(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names of all true conditions, in order."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )


def first_matching_condition_name(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if there is none."""
    return F.coalesce(
        *(F.when(condition, name) for name, condition in conditions.items())
    )
