"""Forecasting models that train on data before a cutoff date and predict outcomes on or after it."""

import datetime
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.analysis.facts import (
    appearances,
    current_lines,
    home_won,
    is_completed_game,
    join_game_columns,
)
from courtside.operators.joins import lookup_join
from courtside.schema import AVAILABLE, STATUSES
from courtside.sources.scratch import materialize

DEFAULT_CUTOFF = datetime.date(2021, 7, 1)

# A small ridge penalty keeps the fit well defined under collinearity or perfect separation.
_REG_PARAM = 1e-3
# Partial sums are aggregated in nondeterministic order; rounding the fitted weights makes predictions reproducible.
_WEIGHT_DECIMAL_PLACES = 6
# Log values and evidence are summed as fixed-point integers in these units, so the sums are order-independent.
_LOG_UNIT, _EVIDENCE_UNIT = 1e-3, 1e-4
# Pseudo-count of reports used to shrink each term's mean toward the global mean.
_PRIOR_REPORTS = 0.25


def predict_home_wins(
    games: DataFrame, cutoff: datetime.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the home win probability for each game on or after `cutoff`.

    Fits a logistic regression on the difference between the two teams' prior average margins, over their full
    history and over their last 20 game days.
    """
    completed_games = games.filter(is_completed_game() & F.isnotnull("game_date"))
    history = _aggregate_prior_games(
        appearances(completed_games), "team_id", "margin", recent_days=20
    )
    features = F.array(
        _smoothed_mean("career", prior_games=10),
        _smoothed_mean("recent", prior_games=10),
    )
    for side in ("home", "away"):
        team_features = history.select(
            F.col("team_id").alias(f"{side}_team_id"),
            "game_date",
            features.alias(f"{side}_form"),
        )
        completed_games = lookup_join(
            completed_games, team_features, [f"{side}_team_id", "game_date"]
        )
    feature_diff = F.zip_with("home_form", "away_form", lambda home, away: home - away)
    examples = materialize(
        completed_games.select(
            "game_id",
            "game_date",
            home_won().alias("home_won"),
            feature_diff.alias("features"),
        )
    )

    log_odds = _fit_and_score(
        LogisticRegression(regParam=_REG_PARAM, family="binomial"),
        examples,
        "home_won",
        cutoff,
    )
    test_set = examples.filter(F.col("game_date") >= cutoff)
    return test_set.select(
        "game_id", "home_won", (1 / (1 + F.exp(-log_odds))).alias("probability")
    )


def predict_next_game_points(
    stat_lines: DataFrame, games: DataFrame, cutoff: datetime.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict each player's points in each game on or after `cutoff`.

    Fits a linear regression on the player's prior scoring averages, over their career and their last 10 game days.
    A third feature, which decays with games played, shrinks predictions for new players toward the league average.
    """
    player_points = (
        current_lines(stat_lines)
        .filter(F.isnotnull("points"))
        .select("player_id", "game_id", "points")
    )
    player_games = materialize(join_game_columns(player_points, games, "game_date"))
    features = F.array(
        _smoothed_mean("career", prior_games=1),
        _smoothed_mean("recent", prior_games=1),
        1 / (F.col("career_games") + 1),
    )
    history = _aggregate_prior_games(
        player_games, "player_id", "points", recent_days=10
    )
    player_features = history.select(
        "player_id", "game_date", features.alias("features")
    )
    examples = materialize(
        lookup_join(player_games, player_features, ["player_id", "game_date"])
    )

    prediction = _fit_and_score(
        LinearRegression(regParam=_REG_PARAM), examples, "points", cutoff
    )
    test_set = examples.filter(F.col("game_date") >= cutoff)
    return test_set.select(
        *player_points.columns,
        F.greatest(prediction, F.lit(0.0)).alias("predicted_points"),
    )


def days_out(injuries: DataFrame, cutoff: datetime.date = DEFAULT_CUTOFF) -> DataFrame:
    """Return the predicted and stated days until a player's return for each injury report on or after `cutoff`.

    The model is Gaussian naive Bayes on the log of the stated days. The status and each word of the description shift
    the prediction toward that term's mean, with lower-variance terms weighted more heavily. Because terms are
    correlated, a linear regression then rescales their combined effect. Term statistics are joined as a table, so the
    vocabulary size is unbounded.
    """
    stated_days = F.datediff("expected_return_date", "report_date").cast("bigint")
    normalized_text = F.lower(F.upper(F.coalesce("description", F.lit(""))))
    # The status stays capitalized so it cannot collide with the same word in a description.
    terms = F.array_union(
        F.array("status"),
        F.regexp_extract_all(normalized_text, F.lit(r"[\p{L}\p{N}]+"), 0),
    )
    reports = materialize(
        injuries.filter(
            F.isnotnull("report_date")
            & F.col("status").isin(*STATUSES)
            & (F.col("status") != AVAILABLE)
        )
        .distinct()
        .withColumns(
            {"stated_days": F.when(stated_days >= 0, stated_days), "terms": terms}
        )
        .select(
            "injury_id", "player_id", "report_date", "status", "stated_days", "terms"
        )
        .withColumn("wording", F.md5(F.array_join("terms", " ")))
    )
    train_set = reports.filter(
        (F.col("report_date") < cutoff) & F.isnotnull("stated_days")
    )
    train_set = train_set.withColumn(
        "log_days", F.rint(F.log1p("stated_days") / _LOG_UNIT).cast("bigint")
    )
    effects = materialize(
        _estimate_wording_effects(
            train_set, reports.select("wording", "terms").distinct()
        )
    )

    fit_stats = map(
        F.zeroifnull,
        [F.regr_slope("log_days", "leaning"), F.avg("leaning"), F.avg("log_days")],
    )
    *fit_stats, max_days = (
        lookup_join(train_set, effects, ["wording"])
        .agg(*fit_stats, F.max("stated_days"))
        .first()
    )
    slope, mean_effect, mean_log_days = _round_weights(fit_stats)
    raw_prediction = F.expm1(
        (mean_log_days + slope * (F.col("leaning") - mean_effect)) * _LOG_UNIT
    )
    # Cap at the training maximum, which a description listing many injuries could otherwise exceed.
    prediction = F.least(
        F.greatest(raw_prediction, F.lit(0.0)), F.lit(float(max_days or 0))
    )
    test_set = lookup_join(
        reports.filter(F.col("report_date") >= cutoff), effects, ["wording"]
    )
    return test_set.withColumn("predicted_days", prediction).drop(
        "terms", "wording", "leaning"
    )


def _aggregate_prior_games(
    df: DataFrame, key_col: str, value_col: str, recent_days: int
) -> DataFrame:
    """Compute career and recent game counts and `value_col` totals per key and game day, using only earlier days.

    The windows run over days rather than games, which bounds their size even for skewed keys. The result has about as
    many rows as `df`, but Spark estimates its size from a few compressed columns, so a merge hint prevents a broadcast.
    """
    daily_totals = df.groupBy(key_col, "game_date").agg(
        F.count("*").alias("games"), F.sum(value_col).alias("total")
    )
    window = Window.partitionBy(key_col).orderBy("game_date")
    frame_starts = {"career": Window.unboundedPreceding, "recent": -recent_days}
    rolling_sums = (
        F.zeroifnull(F.sum(column).over(window.rowsBetween(start, -1))).alias(
            f"{period}_{column}"
        )
        for period, start in frame_starts.items()
        for column in ("games", "total")
    )
    return daily_totals.select(key_col, "game_date", *rolling_sums).hint("merge")


def _smoothed_mean(period: str, prior_games: int) -> Column:
    """Return the period's mean, shrunk toward 0 by a pseudo-count of `prior_games` to reduce small-sample noise."""
    return F.col(f"{period}_total") / (F.col(f"{period}_games") + prior_games)


def _fit_and_score(
    estimator: LinearRegression | LogisticRegression,
    examples: DataFrame,
    label_col: str,
    cutoff: datetime.date,
) -> Column:
    """Fit on the examples before `cutoff` and return the linear score of `features`, or 0 if there is no training data."""
    train_set = examples.filter(F.col("game_date") < cutoff)
    if train_set.isEmpty():
        return F.lit(0.0)
    model = estimator.fit(
        train_set.select(
            array_to_vector("features").alias("features"),
            F.col(label_col).cast("double").alias("label"),
        )
    )
    intercept, *weights = _round_weights([model.intercept, *model.coefficients])
    return intercept + sum(
        weight * F.get("features", i) for i, weight in enumerate(weights)
    )


def _estimate_wording_effects(train_set: DataFrame, wordings: DataFrame) -> DataFrame:
    """Estimate each `wording`'s deviation from the mean `log_days` using training reports that share its `terms`."""
    log_days = F.col("log_days")
    report_count = F.count("*")
    count, total, sum_squares = train_set.agg(
        report_count, F.sum(log_days), F.sum(log_days * log_days)
    ).first()
    mean, variance = (
        (round(total / count), max(sum_squares / count - (total / count) ** 2, 1.0))
        if count
        else (0, 1.0)
    )

    # Term variance is relative to the overall variance; one pseudo-observation keeps it above zero for rare terms.
    deviation = log_days - mean
    centered_sum_squares = (
        F.sum(deviation * deviation) - F.sum(deviation) ** 2 / report_count
    )
    variance_ratio = F.least(
        (centered_sum_squares / variance + 1) / report_count, F.lit(1.0)
    )
    weights = {
        "pull": F.sum(deviation) / (report_count + _PRIOR_REPORTS) / variance_ratio,
        "certainty": 1 / variance_ratio - 1,
    }
    term_weights = (
        train_set.select(F.explode("terms").alias("term"), log_days)
        .groupBy("term")
        .agg(
            *(
                F.rint(weight / _EVIDENCE_UNIT).cast("bigint").alias(name)
                for name, weight in weights.items()
            )
        )
    )
    effect = F.zeroifnull(F.sum("pull") / (1 / _EVIDENCE_UNIT + F.sum("certainty")))
    weighted_terms = lookup_join(
        wordings.select("wording", F.explode("terms").alias("term")),
        term_weights,
        ["term"],
        "left",
    )
    return weighted_terms.groupBy("wording").agg(effect.alias("leaning"))


def _round_weights(weights: Sequence[float]) -> list[float]:
    return [round(float(weight), _WEIGHT_DECIMAL_PLACES) for weight in weights]
