"""Player similarity: archetype clustering and nearest-neighbour search."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.analysis.facts import current_lines, current_metrics
from courtside.functions.logic import all_not_null
from courtside.operators.distributions import with_z_scores
from courtside.operators.neighbours import find_nearest_neighbours
from courtside.schema import METRICS
from courtside.session import run_concurrently
from courtside.sources.scratch import checkpoint, materialize

# Clustering features: each per-minute rate mapped to its source count column.
_STYLE_RATES = {
    "points_rate": "points",
    "rebounds_rate": "rebounds",
    "assists_rate": "assists",
    "steals_rate": "steals",
    "blocks_rate": "blocks",
    "threes_rate": "three_points_attempted",
}
# k-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
_SEEDS = (1, 2, 3)
_MAX_STEPS = 1000
_MIN_TASKS = 4
_PLAYERS_PER_TASK = 200_000


def find_similar_players(metrics: DataFrame, limit: int = 5) -> DataFrame:
    """Find each player's nearest neighbours within a season, using z-scores of the five advanced metrics."""
    complete_metrics = current_metrics(metrics).filter(all_not_null(*METRICS))
    scaled = with_z_scores(complete_metrics, METRICS, "position", per=["season"])
    neighbours = find_nearest_neighbours(
        scaled.withColumnsRenamed({"season": "group", "player_id": "id"}), limit
    )
    return neighbours.toDF(
        "season", "player_id", "place", "other_player_id", "distance"
    )


def cluster_archetypes(
    lines: DataFrame, num_clusters: int = 5, min_games: int = 10
) -> DataFrame:
    """Cluster players with at least `min_games` games by k-means on per-minute rates. Archetype 1 is the largest."""
    rate_exprs = (
        (F.zeroifnull(F.sum(stat)) / F.sum("minutes_played")).alias(rate)
        for rate, stat in _STYLE_RATES.items()
    )
    rates = materialize(
        current_lines(lines)
        .filter(F.col("minutes_played") > 0)
        .groupBy("player_id")
        .agg(*rate_exprs, F.count("*").alias("games"))
        .filter(F.col("games") >= min_games)
        .drop("games")
    )
    num_players = rates.count()
    if not num_players:
        return rates.withColumn("archetype", F.lit(None).cast("bigint"))

    # Initial centroids depend on row order within partitions, so partition and sort deterministically.
    players = checkpoint(
        with_z_scores(rates, list(_STYLE_RATES), "scores")
        .repartition(_MIN_TASKS + num_players // _PLAYERS_PER_TASK, "player_id")
        .sortWithinPartitions("player_id")
        .withColumn("features", array_to_vector("scores"))
    )
    estimators = [
        KMeans(k=num_clusters, seed=seed, initSteps=5, maxIter=_MAX_STEPS)
        for seed in _SEEDS
    ]
    models = run_concurrently(
        lines.sparkSession, lambda estimator: estimator.fit(players), estimators
    )
    if any(model.summary.numIter >= _MAX_STEPS for model in models):
        raise ArithmeticError(f"k-means has not converged after {_MAX_STEPS} steps")
    clustered = min(models, key=_model_selection_key).transform(players)

    sizes = clustered.groupBy("prediction").agg(
        F.count("*").alias("size"), F.min("player_id").alias("lowest_id")
    )
    ranked_ids = [
        row.prediction
        for row in sorted(sizes.collect(), key=lambda row: (-row.size, row.lowest_id))
    ]
    return clustered.select(
        *rates.columns,
        F.array_position(F.lit(ranked_ids), F.col("prediction")).alias("archetype"),
    )


def _model_selection_key(model: KMeansModel) -> tuple[int, float]:
    """Rank models by most non-empty clusters, then by lowest cost, rounded to ignore floating-point noise."""
    num_non_empty = sum(size > 0 for size in model.summary.clusterSizes)
    return -num_non_empty, float(f"{model.summary.trainingCost:.8g}")
