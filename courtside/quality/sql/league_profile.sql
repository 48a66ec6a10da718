WITH wide AS (
    SELECT 'teams' AS table_name, [COLUMNS(*)::VARCHAR] FROM teams
    UNION ALL BY NAME SELECT 'players' AS table_name, [COLUMNS(*)::VARCHAR] FROM players
    UNION ALL BY NAME SELECT 'games' AS table_name, [COLUMNS(*)::VARCHAR] FROM games
    UNION ALL BY NAME SELECT 'player_game_stats' AS table_name, [COLUMNS(*)::VARCHAR] FROM player_game_stats
    UNION ALL BY NAME SELECT 'injuries' AS table_name, [COLUMNS(*)::VARCHAR] FROM injuries
    UNION ALL BY NAME SELECT 'advanced_player_metrics' AS table_name, [COLUMNS(*)::VARCHAR] FROM advanced_player_metrics
),
declared AS (
    SELECT table_name, column_name, data_type IN ('BIGINT', 'DOUBLE') AND NOT suffix(column_name, '_id') AS is_figure
    FROM information_schema.columns
    WHERE table_name IN ('teams', 'players', 'games', 'player_game_stats', 'injuries', 'advanced_player_metrics')
),
cells AS (
    SELECT table_name, column_name, cell, cell[1] AS text, if(is_figure, try_cast(cell[1] AS DOUBLE), NULL) AS figure
    FROM declared
    LEFT JOIN (UNPIVOT wide ON COLUMNS(* EXCLUDE table_name) INTO NAME column_name VALUE cell)
        USING (table_name, column_name)
)
SELECT table_name, column_name, count(text) AS value_count, count(cell) - count(text) AS null_count,
       count(DISTINCT text) AS distinct_count, avg(figure) AS mean, stddev_samp(figure) AS std,
       min(figure) AS min_value, quantile_cont(figure, 0.25) AS p25, quantile_cont(figure, 0.5) AS p50,
       quantile_cont(figure, 0.75) AS p75, max(figure) AS max_value
FROM cells
GROUP BY ALL
