"""Ordinary least squares regression of points on the other measures."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.logic import all_not_null
from courtside.operators.frames import create_small_dataframe
from courtside.schema import MEASURES

MODEL_FEATURES = {
    "minutes": ("minutes_played",),
    "all": ("minutes_played", "rebounds", "assists", "turnovers"),
}
# Terms are treated as collinear when their correlation matrix has an eigenvalue below this threshold.
_COLLINEARITY_TOLERANCE = 1e-11


def points_regression(lines: DataFrame) -> DataFrame:
    """Return each model's coefficients and R-squared, or nulls if it has no unique solution.

    A single pass computes the means and covariances of the five measures, which are sufficient to fit every model.
    MLlib would scan once per model, and would silently return an arbitrary solution to a singular problem.
    """
    pairs = list(combinations_with_replacement(MEASURES, 2))
    count, means, has_variance, upper_triangle = (
        lines.filter(all_not_null(*MEASURES))
        .agg(
            F.count("*"),
            F.array(*(F.zeroifnull(F.avg(measure)) for measure in MEASURES)),
            F.array(*(F.min(measure) < F.max(measure) for measure in MEASURES)),
            F.array(*(F.zeroifnull(F.covar_pop(*pair)) for pair in pairs)),
        )
        .first()
    )
    covariances = np.zeros((len(MEASURES), len(MEASURES)))
    covariances[np.triu_indices(len(MEASURES))] = upper_triangle
    has_variance = np.array(has_variance, dtype=bool)
    covariances = (covariances + np.triu(covariances, 1).T) * np.outer(
        has_variance, has_variance
    )

    rows = []
    for model, terms in MODEL_FEATURES.items():
        coefficients, r_squared = _fit_ols(terms, np.array(means), covariances)
        rows += [
            (model, term, value, count, r_squared)
            for term, value in zip(("intercept", *terms), coefficients)
        ]
    schema = (
        "model string, term string, coefficient double, lines bigint, r_squared double"
    )
    return create_small_dataframe(lines.sparkSession, rows, schema)


def _fit_ols(
    terms: Sequence[str], means: np.ndarray, covariances: np.ndarray
) -> tuple[list[float | None], float | None]:
    x = [MEASURES.index(term) for term in terms]
    y = MEASURES.index("points")
    cov_xx = covariances[np.ix_(x, x)]
    cov_xy = covariances[x, y]
    stddevs = np.sqrt(np.diag(cov_xx))
    if (
        not stddevs.all()
        or np.linalg.eigvalsh(cov_xx / np.outer(stddevs, stddevs))[0]
        < _COLLINEARITY_TOLERANCE
    ):
        return [None] * (len(terms) + 1), None
    slopes = np.linalg.solve(cov_xx, cov_xy)
    r_squared = (
        float(slopes @ cov_xy / covariances[y, y]) if covariances[y, y] else None
    )
    return [float(means[y] - slopes @ means[x]), *map(float, slopes)], r_squared
