"""Single-pass approximate aggregates using fixed-size sketches, for datasets too large to sort or deduplicate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.analysis.facts import join_game_columns
from courtside.schema import MEASURES

_PERCENTILES = (25, 50, 75, 99)
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# 2^16 HyperLogLog buckets have a standard error of about 0.4 percent.
_HLL_LG_CONFIG_K = 16


def estimate_stat_quantiles(lines: DataFrame, games: DataFrame) -> DataFrame:
    """Estimate the quartiles and 99th percentile of the five measures per season."""
    probabilities = [percentile / 100 for percentile in _PERCENTILES]

    def build_quantile_struct(measure: str) -> Column:
        quantiles = F.percentile_approx(
            F.col(measure).cast("double"), probabilities, _QUANTILE_ACCURACY
        )
        return F.struct(
            F.lit(measure).alias("measure"),
            F.count(measure).alias("value_count"),
            *(
                quantiles[index].alias(f"p{percentile}")
                for index, percentile in enumerate(_PERCENTILES)
            ),
        )

    by_season = (
        join_game_columns(lines, games, "season")
        .groupBy("season")
        .agg(F.array(*map(build_quantile_struct, MEASURES)).alias("sketches"))
    )
    return by_season.select("season", F.inline("sketches")).filter(
        F.col("value_count") > 0
    )


def estimate_active_players(lines: DataFrame, games: DataFrame) -> DataFrame:
    """Estimate distinct active players per month, per season and overall by merging monthly HyperLogLog sketches."""
    monthly_sketches = (
        join_game_columns(
            lines.filter(F.isnotnull("player_id")), games, "season", "game_date"
        )
        .groupBy("season", F.trunc("game_date", "month").alias("month"))
        .agg(
            F.count("*").alias("lines"),
            F.hll_sketch_agg("player_id", _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    period_columns = {
        "month": F.date_format("month", "yyyy-MM"),
        "season": F.col("season"),
        "all": F.lit("all"),
    }
    return (
        monthly_sketches.withColumns(period_columns)
        .unpivot(["lines", "sketch"], list(period_columns), "grain", "period")
        .groupBy("grain", "period")
        .agg(
            F.sum("lines").alias("lines"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("players"),
        )
    )
