WITH named AS (
    SELECT player_id, first_name || ' ' || last_name AS player, abbreviation AS team
    FROM ingest_players
    JOIN ingest_teams USING (team_id)
)
SELECT 'top_scoring' AS report, row_number() OVER (ORDER BY points DESC, stat_id) AS row_no,
       player, team, game_date, points, rebounds, assists
FROM numbered_season_lines
JOIN named USING (player_id)
JOIN (SELECT DISTINCT game_id, game_date FROM ingest_games WHERE game_date IS NOT NULL) USING (game_id)
JOIN loaded_rows ON table_name = 'player_game_stats' AND id = stat_id
QUALIFY row_no <= 5
UNION ALL BY NAME
SELECT 'injuries' AS report, row_number() OVER (ORDER BY report_date DESC, injury_id) AS row_no,
       player, team, status, description, coalesce(expected_return_date::VARCHAR, 'TBD') AS expected_return
FROM (SELECT DISTINCT * FROM injuries WHERE report_date IS NOT NULL AND description IS NOT NULL)
JOIN named USING (player_id)
JOIN loaded_rows ON table_name = 'injuries' AND id = injury_id
WHERE status IN ('Questionable', 'Doubtful', 'Out')
  AND player_id IN (SELECT id FROM loaded_rows WHERE table_name = 'players')
UNION ALL BY NAME
SELECT 'offensive_leaders' AS report, row_number() OVER (ORDER BY offensive_rating DESC, metric_id) AS row_no,
       player, team, true_shooting_pct, player_efficiency_rating, offensive_rating
FROM ingest_advanced_metrics
JOIN named USING (player_id)
JOIN loaded_rows ON table_name = 'advanced_player_metrics' AND id = metric_id
QUALIFY row_no <= 10
