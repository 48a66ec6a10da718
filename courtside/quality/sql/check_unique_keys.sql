WITH keyed(table_name, key_text, id) AS (
    SELECT 'teams', abbreviation, team_id FROM teams
    UNION ALL SELECT 'player_game_stats', game_id || '|' || player_id, stat_id FROM player_game_stats
    UNION ALL SELECT 'advanced_player_metrics', player_id || '|' || season, metric_id FROM advanced_player_metrics
)
SELECT table_name, key_text, count(*) AS row_count, min(id) AS first_id, max(id) AS last_id
FROM keyed
WHERE key_text IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
