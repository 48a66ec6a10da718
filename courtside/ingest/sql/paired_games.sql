-- The games of every league, season and season type that have exactly one home and one away row.
WITH two_rows AS (
    SELECT * FROM log_sides
    QUALIFY count(*) OVER (PARTITION BY league_id, season, season_type, api_game_id) = 2
)
SELECT league_id, season, season_type, api_game_id, h.real_date AS game_date,
       h.team_id AS home_team_id, a.team_id AS away_team_id, h.score AS home_score, a.score AS away_score,
       greatest(h.landed_at, a.landed_at) AS completed_at
FROM two_rows h
JOIN two_rows a USING (league_id, season, season_type, api_game_id)
WHERE h.side = 'home' AND a.side = 'away'
