"""Single-pass pairwise correlations, each over the rows where both columns are non-null.

Aggregating per pair would need separate means and variances, since each pair skips different rows. Instead, rows
are grouped by null pattern. All pairs share the moments within a group, and each pair then pools the few groups
in which both of its columns are non-null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def compute_pairwise_correlations(
    df: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute the Pearson `correlation` per `pair`, an index into `pairs`. Pairs with a constant column are omitted."""
    columns = list(dict.fromkeys(column for pair in pairs for column in pair))

    def moments_sql(column: str) -> str:
        quoted = f"`{column}`"
        variance = f"covar_pop({quoted}, {quoted})"
        return f"struct(min({quoted}) AS low, max({quoted}) AS high, avg({quoted}) AS mean, {variance} AS variance)"

    summaries = ", ".join(
        f"struct({index} AS pair, {moments_sql(x)} AS x, {moments_sql(y)} AS y, covar_pop(`{x}`, `{y}`) AS covariance)"
        for index, (x, y) in enumerate(pairs)
    )
    group_stats = (
        df.select(*(F.col(column).cast("double") for column in columns))
        .groupBy(*map(F.isnull, columns))
        .agg(
            F.count("*").alias("size"), F.expr(f"array({summaries})").alias("summaries")
        )
        .select("size", F.inline("summaries"))
        .filter("x.mean IS NOT NULL AND y.mean IS NOT NULL")
    )

    def mean_offset(variable: str) -> Column:
        pair_window = Window.partitionBy("pair")
        mean = F.col(f"{variable}.mean")
        return mean - F.sum(group_stats.size * mean).over(pair_window) / F.sum(
            group_stats.size
        ).over(pair_window)

    def pooled_comoment(
        covariance_col: str, left_offset: str, right_offset: str
    ) -> Column:
        return F.sum(
            group_stats.size
            * (F.col(covariance_col) + F.col(left_offset) * F.col(right_offset))
        )

    denominator = F.sqrt(
        pooled_comoment("x.variance", "dx", "dx")
        * pooled_comoment("y.variance", "dy", "dy")
    )
    return (
        group_stats.withColumns({"dx": mean_offset("x"), "dy": mean_offset("y")})
        .groupBy("pair")
        .agg(
            F.try_divide(pooled_comoment("covariance", "dx", "dy"), denominator).alias(
                "correlation"
            ),
            F.expr("min(x.low) < max(x.high) AND min(y.low) < max(y.high)").alias(
                "both_vary"
            ),
        )
        .filter("both_vary")
        .drop("both_vary")
    )
