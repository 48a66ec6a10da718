-- Every row of the six tables that the season import builds: its keys, its parents and whether it is faulty alone.
SELECT 'teams' AS table_name, team_id AS id, t::VARCHAR AS whole_row, abbreviation AS unique_key,
       []::VARCHAR[] AS parents, division IS NULL OR coalesce(conference NOT IN ('East', 'West'), true) AS faulty
FROM ingest_teams t
UNION ALL
SELECT 'players', player_id, t::VARCHAR, NULL, ['teams ' || team_id], team_id || first_name || last_name IS NULL
FROM ingest_player_profiles t
UNION ALL
SELECT 'games', game_id, t::VARCHAR, NULL, ['teams ' || home_team_id, 'teams ' || away_team_id],
       game_id + home_score + away_score IS NULL OR game_date IS NULL OR coalesce(home_team_id = away_team_id, true)
FROM (SELECT * EXCLUDE (api_game_id) FROM ingest_games) t
UNION ALL
SELECT 'player_game_stats', stat_id, t::VARCHAR, game_id || '|' || player_id,
       ['games ' || game_id, 'players ' || player_id], game_id + minutes_played IS NULL
FROM ingest_player_game_stats t
UNION ALL
SELECT 'injuries', injury_id, t::VARCHAR, NULL, ['players ' || player_id],
       injury_id || status || description || report_date IS NULL
           OR status NOT IN ('Available', 'Questionable', 'Doubtful', 'Out')
FROM ingest_injuries t
UNION ALL
SELECT 'advanced_player_metrics', metric_id, t::VARCHAR, player_id || '|' || season, ['players ' || player_id], false
FROM ingest_advanced_metrics t
