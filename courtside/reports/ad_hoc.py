"""Ad hoc Spark SQL queries over the league tables."""

import threading

from pyspark.sql import DataFrame, SparkSession

from courtside.sources.tables import read_league

# Temp views are session-scoped, so one thread must not replace them while another is resolving its query.
_TEMP_VIEW_LOCK = threading.Lock()

# Five-table query that enriches each stat line with its team, game outcome and season efficiency metrics.
# Player attributes are assembled first, with one map entry per season, so the stat lines need only two joins.
PLAYER_GAME_CONTEXT_SQL = """
WITH seasons AS (
    SELECT player_id, season, max_by(struct(true_shooting_pct, offensive_rating), metric_id) AS efficiency
    FROM advanced_player_metrics
    WHERE season IS NOT NULL
    GROUP BY player_id, season
),
careers AS (
    SELECT player_id, map_from_entries(collect_list(struct(season, efficiency))) AS efficiency
    FROM seasons
    GROUP BY player_id
),
members AS (
    SELECT player_id, team_id, first_name || ' ' || last_name AS player, abbreviation AS team, efficiency
    FROM players
    LEFT JOIN careers USING (player_id)
    JOIN teams USING (team_id)
)
SELECT stat_id, player, team, game_date, season, points,
       CASE
           WHEN home_team_id <> away_team_id AND team_id IN (home_team_id, away_team_id)
                AND home_score IS NOT NULL AND away_score IS NOT NULL
           THEN if((team_id = home_team_id) = (home_score > away_score), 'win', 'loss')
       END AS outcome,
       efficiency[season].true_shooting_pct AS true_shooting_pct,
       efficiency[season].offensive_rating AS offensive_rating
FROM player_game_stats
JOIN games USING (game_id)
JOIN members USING (player_id)
"""


def register_views(spark: SparkSession, folder: str) -> None:
    """Register the six league tables in `folder` as temp views under their table names."""
    for name, df in read_league(spark, folder).items():
        df.createOrReplaceTempView(name)


def run_sql(
    spark: SparkSession, folder: str, text: str, **parameters: object
) -> DataFrame:
    """Run a SQL query over the league tables in `folder`, binding keyword arguments to its `:name` parameters."""
    with _TEMP_VIEW_LOCK:
        register_views(spark, folder)
        return spark.sql(text, args=parameters)
