WITH versions(table_name, key_value, copies) AS (
    SELECT 'teams', team_id, count(*) FROM teams t GROUP BY t, team_id
    UNION ALL SELECT 'players', player_id, count(*) FROM players t GROUP BY t, player_id
    UNION ALL SELECT 'games', game_id, count(*) FROM games t GROUP BY t, game_id
    UNION ALL SELECT 'player_game_stats', stat_id, count(*) FROM player_game_stats t GROUP BY t, stat_id
    UNION ALL SELECT 'injuries', injury_id, count(*) FROM injuries t GROUP BY t, injury_id
    UNION ALL SELECT 'advanced_player_metrics', metric_id, count(*) FROM advanced_player_metrics t GROUP BY t, metric_id
)
SELECT table_name, key_value, sum(copies)::BIGINT AS row_count, count(*) AS versions
FROM versions
GROUP BY ALL
HAVING row_count > 1 OR key_value IS NULL
