"""Exact top-k player pairs per team, without enumerating every pair in every line-up.

A pair only needs to be generated from its smallest shared line-up. Each player's contribution is then bounded by their
points in line-ups of that size or larger (the `ceiling` column). These upper bounds tighten as line-up size grows, and
in the largest line-up they equal the points themselves. Scoring seed pairs among the few players with the highest bounds
in each game gives a threshold (the `bar` column), a lower bound on the k-th best total. Only pairs whose combined bounds
reach it are scored. This is the prefix filter of Bayardo, Ma and Srikant, "Scaling Up All Pairs Similarity Search" (2007).
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.analysis.facts import get_team_lines
from courtside.operators.joins import lookup_join
from courtside.operators.ranking import get_top_n
from courtside.sources.scratch import materialize

_LINEUP_KEYS = ["team_id", "api_game_id"]
_TEAM_PLAYER_KEYS = ["team_id", "player_id"]


def find_top_pairs(box_scores: DataFrame, limit: int = 5) -> DataFrame:
    """Return each team's top player pairs by combined points in the games they played together."""
    lines = materialize(
        _with_upper_bounds(
            materialize(
                get_team_lines(box_scores).select(*_LINEUP_KEYS, "player_id", "points")
            )
        )
    )
    return _rank_pairs(_find_candidate_pairs(lines, limit), lines, limit)


def _with_upper_bounds(lines: DataFrame) -> DataFrame:
    """Add the player's upper bound (`ceiling`) and game count (`games`), windowing over their distinct line-up sizes."""
    lines_with_size = lookup_join(
        lines,
        lines.groupBy(*_LINEUP_KEYS).agg(F.count("*").alias("size")),
        _LINEUP_KEYS,
    )
    # Negative points occur only in faulty feeds, but the bounds must still hold for them.
    positive_points = F.sum(F.greatest("points", F.lit(0)))
    player_window = Window.partitionBy(*_TEAM_PLAYER_KEYS)
    bounds = lines_with_size.groupBy(*_TEAM_PLAYER_KEYS, "size").agg(
        F.sum(positive_points)
        .over(player_window.orderBy(F.desc("size")))
        .alias("gains"),
        F.sum(F.count("*")).over(player_window).alias("games"),
    )
    upper_bound = (F.col("gains") + F.least("points", F.lit(0))).alias("ceiling")
    return lookup_join(lines_with_size, bounds, [*_TEAM_PLAYER_KEYS, "size"]).select(
        *lines.columns, "games", upper_bound
    )


def _find_candidate_pairs(lines: DataFrame, limit: int) -> DataFrame:
    """Return the pairs that could rank in their team's top `limit`."""
    entries = lines.select(
        *_LINEUP_KEYS, F.struct("games", "player_id", "ceiling").alias("one")
    )
    player = F.col("one")
    partner = F.col("other")
    threshold = F.col("bar")
    num_seed_players = math.ceil((1 + math.sqrt(1 + 8 * limit)) / 2)
    seed_players = get_top_n(
        entries,
        [player.ceiling.desc(), player.player_id],
        num_seed_players,
        per=_LINEUP_KEYS,
    ).drop("place")
    cutoff_pairs = _rank_pairs(_pairs(seed_players, seed_players), lines, limit).filter(
        F.col("place") == limit
    )
    thresholds = cutoff_pairs.select(
        "team_id",
        cutoff_pairs.points.alias("bar"),
        cutoff_pairs.player_a.alias("bar_player"),
    )

    # To reach the threshold, a pair's larger upper bound must be at least half of it. At exactly half, the pair
    # can only tie, so it needs a player id low enough to win the tie-break. A team has no threshold only when
    # its line-ups are so small that the seed pairs already cover every pair.
    can_lead = (2 * player.ceiling > threshold) | (
        (2 * player.ceiling == threshold) & (player.player_id <= F.col("bar_player"))
    )
    leads = lookup_join(entries, thresholds, ["team_id"], "left").filter(
        threshold.isNull() | can_lead
    )
    return _pairs(leads, entries).filter(
        threshold.isNull() | (player.ceiling + partner.ceiling >= threshold)
    )


def _pairs(leads: DataFrame, entries: DataFrame) -> DataFrame:
    """Pair each player in `leads` with those in the same line-up who have a smaller bound, or an equal bound and higher id."""
    player, partner = F.col("one"), F.col("other")
    partner_ranks_lower = (partner.ceiling < player.ceiling) | (
        (partner.ceiling == player.ceiling) & (partner.player_id > player.player_id)
    )
    return lookup_join(
        entries.withColumnRenamed("one", "other"), leads, _LINEUP_KEYS
    ).filter(partner_ranks_lower)


def _rank_pairs(pairs: DataFrame, lines: DataFrame, limit: int) -> DataFrame:
    """Rank pairs by total points across their shared games, joining first on the player with fewer games."""
    less_frequent_id = F.least("one", "other").player_id
    more_frequent_id = F.greatest("one", "other").player_id
    distinct_pairs = pairs.select(
        "team_id",
        less_frequent_id.alias("player_id"),
        more_frequent_id.alias("partner_id"),
    ).distinct()
    partner_lines = lines.select(
        *_LINEUP_KEYS,
        lines.player_id.alias("partner_id"),
        lines.points.alias("partner_points")
    )
    shared_games = lookup_join(
        lookup_join(lines, distinct_pairs, _TEAM_PLAYER_KEYS),
        partner_lines,
        [*_LINEUP_KEYS, "partner_id"],
    )

    id_columns = "player_id", "partner_id"
    pair_totals = shared_games.groupBy(
        "team_id",
        F.least(*id_columns).alias("player_a"),
        F.greatest(*id_columns).alias("player_b"),
    ).agg(
        F.count("*").alias("games"),
        F.sum(F.col("points") + F.col("partner_points")).alias("points"),
    )
    top_pairs = get_top_n(
        pair_totals, [F.desc("points"), "player_a", "player_b"], limit, per=["team_id"]
    )
    return top_pairs.select(
        "team_id", "place", "player_a", "player_b", "games", "points"
    )
