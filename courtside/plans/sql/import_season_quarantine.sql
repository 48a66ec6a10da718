WITH counted AS (
    SELECT table_name, (SELECT count(*) FROM built_rows b WHERE b.table_name = t.table_name) AS rows_built,
           (SELECT count(*) FROM loaded_rows l WHERE l.table_name = t.table_name) AS rows_loaded
    FROM unnest(['teams', 'players', 'games', 'player_game_stats', 'injuries', 'advanced_player_metrics']) t(table_name)
)
SELECT table_name, rows_built, rows_built - rows_loaded AS rows_rejected, rows_loaded FROM counted
