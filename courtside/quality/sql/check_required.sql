WITH nulls AS (
    SELECT 'teams' AS table_name, team_id AS row_id, COLUMNS(* EXCLUDE (team_id)) IS NULL AS '\0' FROM teams
    UNION ALL BY NAME
    SELECT 'players' AS table_name, player_id AS row_id,
           COLUMNS(* EXCLUDE (player_id, height_inches, weight_lbs)) IS NULL AS '\0'
    FROM players
    UNION ALL BY NAME
    SELECT 'games' AS table_name, game_id AS row_id, COLUMNS(* EXCLUDE (game_id)) IS NULL AS '\0' FROM games
    UNION ALL BY NAME
    SELECT 'player_game_stats' AS table_name, stat_id AS row_id, COLUMNS(* EXCLUDE (stat_id)) IS NULL AS '\0'
    FROM player_game_stats
    UNION ALL BY NAME
    SELECT 'injuries' AS table_name, injury_id AS row_id,
           COLUMNS(* EXCLUDE (injury_id, expected_return_date)) IS NULL AS '\0'
    FROM injuries
    UNION ALL BY NAME
    SELECT 'advanced_player_metrics' AS table_name, metric_id AS row_id, COLUMNS(* EXCLUDE (metric_id)) IS NULL AS '\0'
    FROM advanced_player_metrics
)
SELECT table_name, row_id, column_name
FROM (UNPIVOT nulls ON COLUMNS(* EXCLUDE (table_name, row_id)) INTO NAME column_name VALUE missing)
WHERE missing
