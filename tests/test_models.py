"""Tests for ratings against dense solutions, approximations against exact results, and forecasts on held-out data."""

from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from courtside.analysis import queries as analysis
from courtside.catalog import build_sql_with_views
from courtside.models import forecasts, likeness, positions, queries, regression
from courtside.schema import GAMES, INJURIES, LINES, MEASURES, METRICS, PLAYERS
from courtside.sources.tables import read_table, read_tables
from tests.support import (
    query_duckdb,
    assert_same_rows,
    make_dataframe,
    recorded_exchanges,
    collect_rows,
)
from tests.tidy_league import league, line

CUTOFF = forecasts.DEFAULT_CUTOFF


@pytest.fixture(params=["small_folder", "awkward_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def table(folder: str, sql: str) -> pd.DataFrame:
    return query_duckdb(folder, build_sql_with_views(sql)).to_pandas()


def solve_dense_ridge(entries: pd.DataFrame, penalty: float) -> pd.Series:
    """Solve ridge regression with a dense design matrix, given rows of `game`, `term`, `sign` and `margin`."""
    design = entries.pivot(index="game", columns="term", values="sign").fillna(0.0)
    margins = entries.groupby("game").margin.first()[design.index]
    solution = np.linalg.solve(
        design.T @ design + penalty * np.eye(design.shape[1]), design.T @ margins
    )
    return pd.Series(solution, design.columns)


def compute_z_scores(values: pd.DataFrame) -> np.ndarray:
    return (
        ((values - values.mean()) / values.std(ddof=0).where(values.nunique() > 1))
        .fillna(0.0)
        .to_numpy()
    )


def test_adjusted_margins_match_dense_ridge_solution(spark, folder):
    entries = table(
        folder,
        """SELECT season, game_id AS game, team_id AS term, if(venue = 'home', 1, -1) AS sign,
                  scored - conceded AS lead, sign * lead AS margin
           FROM team_appearances WHERE season IS NOT NULL""",
    )
    expected = [
        (
            season,
            team,
            int((rows.term == team).sum()),
            int(rows.lead[rows.term == team].sum()),
            100 + strength,
        )
        for season, rows in entries.groupby("season")
        for team, strength in solve_dense_ridge(rows, 10).items()
    ]
    assert_same_rows(
        collect_rows(queries.team_adjusted_margin(spark, folder)),
        expected,
        tolerance=1e-4,
    )


def test_player_impact_matches_dense_ridge_solution(spark, folder):
    entries = table(
        folder,
        """SELECT api_game_id AS game, player_id AS term, if(l.team_id = h.team_id, 1, -1) AS sign,
                  h.pts - a.pts AS margin
           FROM corrected_box_lines l JOIN log_sides h USING (api_game_id) JOIN log_sides a USING (api_game_id)
           WHERE h.side = 'home' AND a.side = 'away' AND h.team_id <> a.team_id AND margin IS NOT NULL
             AND l.team_id IN (h.team_id, a.team_id)
             AND api_game_id IN (SELECT api_game_id FROM log_sides GROUP BY ALL HAVING count(*) = 2)""",
    )
    game_counts = entries.term.value_counts().to_dict()
    expected = [
        (player, game_counts[player], 100 + effect)
        for player, effect in solve_dense_ridge(entries, 20).items()
    ]
    assert_same_rows(
        collect_rows(queries.player_impact(spark, folder)), expected, tolerance=1e-4
    )


def test_elo_matches_sequential_monthly_updates(spark, folder):
    appearances = table(
        folder,
        "SELECT *, date_trunc('month', game_date)::DATE AS month FROM team_appearances WHERE game_date IS NOT NULL",
    )
    ratings = defaultdict(lambda: 1500.0)
    expected = []
    for month, games in appearances.groupby("month"):
        prior = ratings.copy()
        for team, team_games in games.groupby("team_id"):
            expected_wins = sum(
                1 / (1 + 10 ** ((prior[opponent] - prior[team]) / 400))
                for opponent in team_games.opponent_id
            )
            ratings[team] += min(20, 700 / len(team_games)) * (
                team_games.won.sum() - expected_wins
            )
            expected.append(
                (team, month, len(team_games), int(team_games.won.sum()), ratings[team])
            )
    assert_same_rows(collect_rows(queries.team_elo(spark, folder)), expected)


def test_points_regression_matches_least_squares(spark, folder):
    lines = (
        table(folder, "FROM player_game_stats")[list(MEASURES)]
        .dropna()
        .assign(intercept=1.0)
    )
    expected = []
    for model, terms in regression.MODEL_FEATURES.items():
        design = lines[["intercept", *terms]]
        weights, (squared_error,), *_ = np.linalg.lstsq(design, lines.points)
        r_squared = 1 - squared_error / (len(lines) * lines.points.var(ddof=0))
        expected += [
            (model, term, weight, len(lines), r_squared)
            for term, weight in zip(design, weights)
        ]
    assert_same_rows(collect_rows(queries.points_regression(spark, folder)), expected)


def test_regression_returns_null_for_collinear_features(spark):
    lines = [
        line(
            n,
            n,
            n,
            7,
            minutes_played=n / 10,
            rebounds=n % 3,
            assists=n % 5,
            turnovers=n % 3 + n % 5,
        )
        for n in range(40)
    ]
    fitted = collect_rows(
        regression.points_regression(make_dataframe(spark, LINES, lines)),
        "model",
        "coefficient",
        "r_squared",
    )
    assert fitted == [
        ("minutes", 7.0, None),
        ("minutes", 0.0, None),
        *[("all", None, None)] * 5,
    ]


def test_similar_players_are_exact_nearest_neighbours(spark, folder):
    neighbours_by_player = (
        queries.similar_players(spark, folder)
        .toPandas()
        .sort_values("place")
        .groupby(["season", "player_id"])
    )
    for season, rows in (
        table(folder, "FROM current_metrics").dropna().groupby("season")
    ):
        z_scores = compute_z_scores(rows[list(METRICS)])
        for player, player_vector in zip(rows.player_id, z_scores):
            distances = pd.Series(
                np.linalg.norm(z_scores - player_vector, axis=1), rows.player_id
            ).drop(player)
            neighbours = neighbours_by_player.get_group((season, player))
            assert list(neighbours.place) == list(range(1, len(neighbours) + 1))
            assert neighbours.other_player_id.is_unique
            assert list(neighbours.distance) == pytest.approx(sorted(distances)[:5])
            assert list(neighbours.distance) == pytest.approx(
                list(distances[neighbours.other_player_id])
            )


def test_approx_quantiles_have_bounded_rank_error(spark, medium_folder):
    lines = table(medium_folder, "FROM player_game_stats JOIN games USING (game_id)")
    estimates = collect_rows(analysis.approx_stat_quantiles(spark, medium_folder))
    assert len(estimates) == lines.season.nunique() * len(MEASURES)
    for season, measure, count, *quantiles in estimates:
        values = lines[measure][lines.season == season].dropna()
        assert count == len(values)
        assert set(quantiles) <= set(values)
        for probability, estimate in zip((0.25, 0.5, 0.75, 0.99), quantiles):
            assert (values < estimate).sum() <= (probability + 0.001) * count + 1
            assert (values <= estimate).sum() >= (probability - 0.001) * count - 1


def test_approx_distinct_player_counts_are_within_tolerance(spark, medium_folder):
    by_period = table(
        medium_folder,
        """SELECT unnest([strftime(game_date, '%Y-%m'), season, 'all']) AS period, player_id
           FROM player_game_stats JOIN games USING (game_id) WHERE season || game_date || player_id IS NOT NULL""",
    ).groupby("period")
    expected = {
        period: (len(rows), pytest.approx(rows.player_id.nunique(), rel=0.03, abs=2))
        for period, rows in by_period
    }
    estimates = analysis.approx_active_players(spark, medium_folder).collect()
    assert {row.period: (row.lines, row.players) for row in estimates} == expected


def test_home_win_model_beats_base_rate(spark, medium_folder):
    games = table(
        medium_folder,
        "FROM team_appearances WHERE venue = 'home' AND game_date IS NOT NULL",
    )
    scored = queries.home_win_model(spark, medium_folder).toPandas()
    train = games[games.game_date < CUTOFF]
    holdout = games[games.game_date >= CUTOFF]

    assert sorted(zip(scored.game_id, scored.home_won)) == sorted(
        zip(holdout.game_id, holdout.won)
    )
    assert scored.probability.between(0, 1).all()
    assert ((scored.probability - scored.home_won) ** 2).mean() <= 0.97 * (
        (train.won.mean() - holdout.won) ** 2
    ).mean()


def test_points_forecast_beats_mean_baseline(spark, medium_folder):
    lines = table(
        medium_folder, "FROM current_lines JOIN games USING (game_id)"
    ).dropna(subset=["points", "game_date"])
    scored = queries.next_game_points(spark, medium_folder).toPandas()
    train = lines[lines.game_date < CUTOFF]
    holdout = lines[lines.game_date >= CUTOFF]

    assert len(scored) == len(holdout)
    assert scored.predicted_points.between(0, 100).all()
    error = np.linalg.norm(scored.predicted_points - scored.points)
    assert error <= 0.9 * np.linalg.norm(train.points.mean() - holdout.points)


def test_forecasts_do_not_leak_same_day_or_future_data(spark, awkward_folder):
    lines, games = read_tables(spark, awkward_folder, LINES, GAMES)
    as_of_date = date(2021, 7, 19)
    games_to_date = games.where(games.game_date <= as_of_date).select("game_id")
    perturbed_game_ids = [
        row.game_id for row in games.where(games.game_date >= as_of_date).collect()
    ]
    assert not games.where(games.game_date == as_of_date).isEmpty()

    def perturb(df, column):
        offset = F.when(df.game_id.isin(perturbed_game_ids), 50).otherwise(0)
        return df.withColumn(column, df[column] + offset).repartition(3)

    def predict(lines, games):
        probabilities = forecasts.predict_home_wins(games).join(
            games_to_date, "game_id"
        )
        points = forecasts.predict_next_game_points(lines, games).join(
            games_to_date, "game_id"
        )
        return sorted(collect_rows(probabilities.drop("home_won"))), sorted(
            collect_rows(points.drop("points"))
        )

    assert predict(perturb(lines, "points"), perturb(games, "home_score")) == predict(
        lines, games
    )


def test_forecasts_handle_empty_or_constant_training_data(spark):
    games, lines, injuries = (
        make_dataframe(spark, table, league()[table])
        for table in (GAMES, LINES, INJURIES)
    )
    scoreless_lines = lines.withColumn("points", F.lit(0))
    for cutoff in (date(2000, 1, 1), date(2024, 1, 3)):
        predictions = [
            *collect_rows(forecasts.predict_home_wins(games, cutoff), "probability"),
            *collect_rows(
                forecasts.predict_next_game_points(lines, games, cutoff),
                "predicted_points",
            ),
            *collect_rows(
                forecasts.predict_next_game_points(scoreless_lines, games, cutoff),
                "predicted_points",
            ),
            *collect_rows(forecasts.days_out(injuries, cutoff), "predicted_days"),
        ]
        assert len(predictions) >= 6
        assert all(0 <= value <= 31 for (value,) in predictions)


def test_days_out_beats_median_baseline(spark, medium_folder):
    reports = table(
        medium_folder,
        """SELECT DISTINCT *, expected_return_date - report_date AS days FROM injuries
           WHERE report_date IS NOT NULL AND status IN ('Out', 'Doubtful', 'Questionable')""",
    )
    median = reports.days[(reports.report_date < CUTOFF) & (reports.days >= 0)].median()
    scored = queries.return_date_model(spark, medium_folder).toPandas()

    assert len(scored) == (reports.report_date >= CUTOFF).sum()
    assert scored.predicted_days.between(0, reports.days.max()).all()
    assert (scored.predicted_days - scored.stated_days).abs().mean() <= 0.8 * (
        median - scored.stated_days
    ).abs().mean()


def test_days_out_learns_from_large_vocabulary_of_rare_tokens(spark):
    reports = [
        dict(
            zip(
                INJURIES.columns,
                (
                    word,
                    1,
                    day,
                    "Out",
                    f"sore w{word} again",
                    day + timedelta(word % 97),
                ),
            )
        )
        for word in range(8000)
        for day in (CUTOFF - timedelta(1), CUTOFF)
    ]
    scored = forecasts.days_out(make_dataframe(spark, INJURIES, reports)).toPandas()
    assert (scored.predicted_days - scored.stated_days).abs().mean() <= 0.3 * (
        48 - scored.stated_days
    ).abs().mean()


def test_days_out_is_insensitive_to_case_and_partitioning(spark, awkward_folder):
    injuries = read_table(spark, awkward_folder, INJURIES)
    uppercased = injuries.withColumn(
        "description", F.upper(F.coalesce("description", F.lit("")))
    ).repartition(3)
    assert set(collect_rows(forecasts.days_out(uppercased))) == set(
        collect_rows(forecasts.days_out(injuries))
    )


def test_position_model_beats_majority_class_baseline(spark, medium_folder):
    scored = queries.position_model(spark, medium_folder).toPandas()
    labelled = scored[scored.labelled]

    assert len(scored) == len(table(medium_folder, "FROM players"))
    assert (scored.labelled == scored.position.isin(positions.POSITIONS)).all()
    assert scored.predicted_position.isin(positions.POSITIONS).all()
    baseline_accuracy = labelled.position.value_counts(normalize=True).max()
    assert (
        labelled.position == labelled.predicted_position
    ).mean() >= baseline_accuracy + 0.15


def test_position_predictions_have_no_label_leakage(spark):
    guards = [
        {"player_id": player_id, "position": "G", "height_inches": 70 + player_id % 3}
        for player_id in range(30)
    ]
    only_centre = {"player_id": 99, "position": "C", "height_inches": 90}
    empty_lines = make_dataframe(spark, LINES, [])
    for players, expected in (([*guards, only_centre], "G"), ([only_centre], "F")):
        predicted = positions.predict_positions(
            make_dataframe(spark, PLAYERS, players), empty_lines
        )
        assert (
            dict(collect_rows(predicted, "player_id", "predicted_position"))[99]
            == expected
        )


def test_fifty_minutes_played_is_enough_to_predict_position(spark):
    positions_by_id = {
        player_id: "C" if player_id % 3 == 0 else "G" for player_id in range(30)
    } | {90: None, 91: None}
    players = make_dataframe(
        spark,
        PLAYERS,
        [
            {"player_id": key, "position": value}
            for key, value in positions_by_id.items()
        ],
    )
    lines = [
        line(
            n, 1, n, 0, minutes_played=50.0, rebounds=(20 if n % 3 == 0 else 2) + n % 2
        )
        for n in positions_by_id
    ]
    predicted = positions.predict_positions(
        players, make_dataframe(spark, LINES, lines)
    ).where("NOT labelled")
    assert dict(collect_rows(predicted, "player_id", "predicted_position")) == {
        90: "C",
        91: "G",
    }


def test_k_means_raises_on_non_convergence(spark, small_folder, monkeypatch):
    monkeypatch.setattr(likeness, "_MAX_STEPS", 1)
    with pytest.raises(ArithmeticError, match="converged"):
        queries.player_archetypes(spark, small_folder)


def test_archetype_clusters_are_compact_numbered_by_size_and_deterministic(
    spark, medium_folder
):
    lines = read_table(spark, medium_folder, LINES)
    clustered = likeness.cluster_archetypes(lines).orderBy("player_id").toPandas()
    expected = table(
        medium_folder,
        """SELECT player_id, sum(points) / sum(minutes_played) AS rate FROM current_lines
           WHERE minutes_played > 0 GROUP BY ALL HAVING count(*) >= 10 ORDER BY ALL""",
    )
    z_scores = compute_z_scores(clustered.filter(like="_rate"))
    centroids = pd.DataFrame(z_scores).groupby(clustered.archetype).mean().to_numpy()
    squared_distances = ((z_scores[:, None] - centroids) ** 2).sum(axis=2)
    labels = clustered.archetype.to_numpy() - 1

    assert list(clustered.points_rate) == pytest.approx(list(expected.rate))
    assert len(centroids) == 5
    assert list(np.bincount(labels)) == sorted(np.bincount(labels), reverse=True)
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        <= 0.55 * (z_scores**2).sum()
    )
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert list(
        likeness.cluster_archetypes(lines.repartition(3))
        .orderBy("player_id")
        .toPandas()
        .archetype
    ) == list(labels + 1)


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_archetype_count_matches_distinct_player_profiles_up_to_five(spark, kinds):
    points_by_player = [0] * 40 + [10**kind for kind in range(1, kinds)]
    lines = [
        line(game, game, player, points)
        for player, points in enumerate(points_by_player)
        for game in range(10)
    ]
    clustered = likeness.cluster_archetypes(
        make_dataframe(spark, LINES, lines)
    ).orderBy("player_id")
    assert [archetype for (archetype,) in collect_rows(clustered, "archetype")] == [
        1
    ] * 40 + list(range(2, kinds + 1))


def test_daily_form_features_are_never_broadcast(spark):
    games, lines = (
        make_dataframe(spark, source, league()[source]) for source in (GAMES, LINES)
    )
    with recorded_exchanges() as exchanges:
        forecasts.predict_home_wins(games)
        forecasts.predict_next_game_points(lines, games)
    feature_exchanges = [
        exchange
        for exchange in exchanges
        if {"home_form", "away_form", "features"} & set(exchange.columns)
    ]
    assert feature_exchanges and not any(
        exchange.is_broadcast for exchange in feature_exchanges
    )
