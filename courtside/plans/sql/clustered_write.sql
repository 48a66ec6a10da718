SELECT 'players_by_team' AS layout, count(*) AS row_count, count(*) - count(team_id) AS null_keys,
       count(DISTINCT team_id) AS distinct_keys
FROM players
UNION ALL
SELECT 'games_by_date', count(*), count(*) - count(game_date), count(DISTINCT game_date) FROM games
UNION ALL
SELECT 'lines_by_player', count(*), count(*) - count(player_id), count(DISTINCT player_id) FROM player_game_stats
UNION ALL
SELECT 'lines_by_points', count(*), count(*) - count(points), count(DISTINCT points) FROM player_game_stats
UNION ALL
SELECT 'injuries_by_status', count(*), count(*) - count(status), count(DISTINCT status) FROM injuries
UNION ALL
SELECT 'metrics_by_rating', count(*), count(*) - count(offensive_rating), count(DISTINCT offensive_rating)
FROM advanced_player_metrics
