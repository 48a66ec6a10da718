"""Team and player strength ratings. Ratings stay in DataFrames, so they scale to any number of teams or players."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.analysis.facts import appearances
from courtside.ingest.box_scores import get_corrected_lines, get_rows_for_games
from courtside.ingest.games import aggregate_game_sides
from courtside.operators.frames import create_small_dataframe
from courtside.operators.joins import lookup_join
from courtside.operators.linear_systems import (
    resident_gram_matrix,
    resident_matrix,
    solve,
)
from courtside.sources.filesystem import Folder, literal_path
from courtside.sources.scratch import materialize, create_scratch_folder

AVERAGE_RATING = 100
# Maximum absolute error of a rating. A ridge system has no eigenvalue below its penalty,
# so a residual norm of at most penalty * tolerance guarantees this bound.
_RATING_TOLERANCE = 0.005

_INITIAL_ELO = 1500.0
# An Elo lead of this size makes a win ten times as likely as a loss.
_ELO_SCALE = 400
# Maximum rating change per game and per month.
_ELO_K_FACTOR = 20
_ELO_MONTHLY_CAP = 700


def compute_adjusted_margins(games: DataFrame, prior_games: float = 10) -> DataFrame:
    """Rate each team per season as 100 plus its expected margin against an average team.

    A team's strength is its total margin plus its opponents' strengths, divided by its games plus `prior_games`.
    The prior games act as draws that shrink teams with few games toward the average.
    """
    team_key = ["season", "team_id"]
    matchups = materialize(
        appearances(games.filter(F.isnotnull("season")))
        .groupBy(*team_key, "opponent_id")
        .agg(F.count("*").alias("games"), F.sum("margin").alias("margin"))
    )
    equations = matchups.groupBy(*team_key).agg(
        F.sum("games").alias("games"),
        F.sum("margin").alias("target"),
        (F.sum("games") + prior_games).alias("diagonal"),
    )

    def matvec(strengths: DataFrame) -> DataFrame:
        weighted_strength = F.col("games") * F.col("value")
        team_term = F.struct("team_id", weighted_strength.alias("value"))
        opponent_term = F.struct(
            F.col("opponent_id").alias("team_id"), (-weighted_strength).alias("value")
        )
        matchup_terms = join_strengths(strengths).select(
            "season", F.inline(F.array(team_term, opponent_term))
        )
        return matchup_terms.unionByName(
            strengths.withColumn("value", prior_games * F.col("value"))
        )

    with resident_matrix(matchups.drop("margin"), team_key) as join_strengths:
        solved = solve(equations, team_key, matvec, prior_games * _RATING_TOLERANCE)
    return solved.select(
        *team_key,
        "games",
        solved.target.alias("total_margin"),
        (AVERAGE_RATING + solved.solution).alias("rating"),
    )


def estimate_player_impact(
    game_log: DataFrame, box_scores: DataFrame, penalty: float = 20
) -> DataFrame:
    """Rate each player as 100 plus their effect on the final margin, by ridge regression on home/away indicators."""
    games = (
        aggregate_game_sides(game_log)
        .withColumn("margin", F.col("home_pts") - F.col("away_pts"))
        .filter(
            F.col("paired")
            & (F.col("home_team_id") != F.col("away_team_id"))
            & F.isnotnull("margin")
        )
        .select("api_game_id", "home_team_id", "away_team_id", "margin")
    )
    sign = F.when(F.col("team_id") == F.col("home_team_id"), 1).when(
        F.col("team_id") == F.col("away_team_id"), -1
    )
    lines = get_corrected_lines(
        get_rows_for_games(box_scores, games).withColumn("sign", sign), "sign", "margin"
    )
    entries = materialize(
        lines.filter(F.isnotnull("sign")).select(
            "api_game_id", "player_id", "team_id", "sign", "margin"
        )
    )
    equations = entries.groupBy("player_id").agg(
        F.count("*").alias("games"),
        F.sum(entries.sign * entries.margin).alias("target"),
        (F.count("*") + penalty).alias("diagonal"),
    )

    # Multiplying by the design matrix and then its transpose avoids building the player-by-player Gram matrix.
    # A game has two teams and a player has few, so nearly all aggregation is local to a team.
    with resident_gram_matrix(
        entries, row="api_game_id", column="player_id", weight="sign", group="team_id"
    ) as matvec:
        solved = solve(
            equations, ["player_id"], matvec, penalty * _RATING_TOLERANCE, ridge=penalty
        )
    return solved.select(
        "player_id", "games", (AVERAGE_RATING + solved.solution).alias("rating")
    )


def compute_monthly_elo(games: DataFrame) -> DataFrame:
    """Compute each team's Elo rating after every month in which it played.

    All games in a month use the start-of-month ratings, so there is one parallel step per calendar month. Ratings
    are partitioned by the team's next active month, so each step reads and writes only the teams that play.
    """
    spark = games.sparkSession
    matchups = (
        appearances(games.filter(F.isnotnull("game_date")))
        .groupBy(
            F.unix_date(F.trunc("game_date", "month")).alias("month"),
            "team_id",
            "opponent_id",
        )
        .agg(F.count("*").alias("games"), F.count_if("won").alias("wins"))
    )
    next_month = F.lead("month").over(Window.partitionBy("team_id").orderBy("month"))
    schedule = (
        matchups.select("team_id", "month")
        .distinct()
        .withColumn("next_month", next_month)
    )
    matchups = materialize(
        lookup_join(matchups, schedule, ["team_id", "month"]).hint(
            "rebalance", "month"
        ),
        "month",
    )
    months = sorted(row.month for row in matchups.select("month").distinct().collect())
    team_elo, opponent_elo = (
        F.coalesce(rating, F.lit(_INITIAL_ELO))
        for rating in ("rating", "opponent_rating")
    )
    expected_wins = F.sum(
        F.col("games") / (1 + F.pow(10, (opponent_elo - team_elo) / _ELO_SCALE))
    )
    k_factor = F.least(F.lit(_ELO_K_FACTOR), _ELO_MONTHLY_CAP / F.sum("games"))
    monthly_aggs = [
        F.sum("games").alias("games"),
        F.sum("wins").alias("wins"),
        (F.max(team_elo) + k_factor * (F.sum("wins") - expected_wins)).alias("rating"),
    ]

    history = Folder(spark, create_scratch_folder(spark))

    def read_ratings(subpath: str) -> DataFrame:
        schema = "team_id bigint, month int, games bigint, wins bigint, rating double"
        if not history.contains(subpath):
            return create_small_dataframe(spark, [], schema)
        return spark.read.schema(schema).parquet(
            literal_path(f"{history.path}/{subpath}")
        )

    for month in months:
        ratings = read_ratings(f"ratings/next_month={month}").select(
            "team_id", "rating"
        )
        joined = lookup_join(
            matchups.filter(matchups.month == month), ratings, ["team_id"], "left"
        )
        joined = lookup_join(
            joined,
            ratings.toDF("opponent_id", "opponent_rating"),
            ["opponent_id"],
            "left",
        )
        updated_ratings = joined.groupBy("team_id", "month", "next_month").agg(
            *monthly_aggs
        )
        updated_ratings.write.parquet(
            f"{history.path}/ratings", mode="append", partitionBy="next_month"
        )
    month_start = F.date_from_unix_date("month").alias("month_start")
    return read_ratings("ratings").select(
        "team_id", month_start, "games", "wins", "rating"
    )
