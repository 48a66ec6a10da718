SELECT 'teams' AS table_name, team_id AS row_id, 'allowed_value' AS rule, conference AS bad_value
FROM teams
WHERE conference NOT IN ('East', 'West')
UNION ALL
SELECT 'injuries', injury_id, 'allowed_value', status
FROM injuries
WHERE status NOT IN ('Available', 'Questionable', 'Doubtful', 'Out')
UNION ALL
SELECT 'games', game_id, 'distinct_teams', home_team_id::VARCHAR
FROM games
WHERE home_team_id = away_team_id
