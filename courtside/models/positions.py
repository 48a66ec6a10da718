"""Predict a player's position from height, weight and per-minute statistics.

The model is Gaussian naive Bayes with one pooled variance per feature. Unlike MLlib's classifiers, it can skip
missing features instead of imputing them. All cross-validation folds are fitted in a single aggregation.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.sources.scratch import materialize

POSITIONS = ("G", "G/F", "F", "F/C", "C")
# Fallback prediction when the other folds have no labelled players.
_DEFAULT_POSITION = "F"
_RATES = ("rebounds", "assists", "steals", "blocks", "three_points_attempted")
_FEATURES = ("height_inches", "weight_lbs", *_RATES)
# Rates from few minutes are noisy, so they are weighted by playing time. The weight is 0.5 at this many minutes.
_HALF_WEIGHT_MINUTES = 96
_NUM_FOLDS = 5


def predict_positions(players: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the out-of-fold prediction of each player's most likely position."""
    minutes = F.sum("minutes_played")
    rate_exprs = ((F.sum(stat) / minutes).alias(stat) for stat in _RATES)
    weight = (minutes / (minutes + _HALF_WEIGHT_MINUTES)).alias("rate_weight")
    rates = (
        lines.filter(F.col("minutes_played") > 0)
        .groupBy("player_id")
        .agg(*rate_exprs, weight)
    )
    features = materialize(
        players.join(rates, "player_id", "left").select(
            "player_id",
            "position",
            (F.isnotnull("position") & F.col("position").isin(*POSITIONS)).alias(
                "labelled"
            ),
            F.pmod(F.xxhash64("player_id"), F.lit(_NUM_FOLDS))
            .cast("int")
            .alias("fold"),
            *_FEATURES,
            "rate_weight",
        )
    )

    def score_position(profile: Column) -> Column:
        squared_distance = sum(
            F.zeroifnull(
                _feature_weight(name)
                * F.try_divide(
                    (F.col(name) - profile[name]) ** 2, profile[f"{name}_variance"]
                )
            )
            for name in _FEATURES
        )
        return F.struct(
            (F.log(profile.players) - squared_distance / 2).alias("score"),
            profile.position.alias("position"),
        )

    prediction = F.coalesce(
        F.array_max(F.transform("profiles", score_position)).position,
        F.lit(_DEFAULT_POSITION),
    )
    # Broadcast the models: there is only one row per fold, each with a profile per position.
    with_models = features.join(
        F.broadcast(_fit_fold_models(features.filter("labelled"))), "fold", "left"
    )
    return with_models.select(
        "player_id", "position", "labelled", prediction.alias("predicted_position")
    )


def _feature_weight(feature: str) -> Column:
    """Return the weight of a player's feature value, or null if the value is missing."""
    return F.when(
        F.isnotnull(feature), F.col("rate_weight") if feature in _RATES else 1.0
    )


def _fit_fold_models(labelled: DataFrame) -> DataFrame:
    """Fit each fold's model on the other folds: player counts and feature means per position, and pooled variances."""
    other_folds = F.explode(
        F.array_except(F.lit(list(range(_NUM_FOLDS))), F.array("fold"))
    )
    fold_window = Window.partitionBy("fold")

    def moment(feature: str, power: int = 1) -> Column:
        return F.try_divide(
            F.sum(_feature_weight(feature) * F.col(feature) ** power),
            F.sum(_feature_weight(feature)),
        )

    def pooled_variance(feature: str) -> Column:
        sum_sq = F.sum(
            (moment(feature, 2) - moment(feature) ** 2)
            * F.sum(_feature_weight(feature))
        ).over(fold_window)
        # The variance floor keeps a feature usable even if it is constant within each position.
        return F.greatest(
            F.try_divide(sum_sq, F.sum(F.count(feature)).over(fold_window)), F.lit(1e-9)
        )

    profiles = (
        labelled.withColumn("fold", other_folds)
        .groupBy("fold", "position")
        .agg(
            F.count("*").alias("players"),
            *(
                pooled_variance(feature).alias(f"{feature}_variance")
                for feature in _FEATURES
            ),
            *(moment(feature).alias(feature) for feature in _FEATURES),
        )
    )
    return profiles.groupBy("fold").agg(
        F.collect_list(F.struct(*profiles.columns)).alias("profiles")
    )
