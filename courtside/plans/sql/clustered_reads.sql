WITH best AS (
    SELECT * FROM player_game_stats ORDER BY points DESC NULLS LAST, stat_id LIMIT 5
),
found AS (
    SELECT 'lines_by_points' AS layout, stat_id AS row_id, * FROM best
    UNION ALL BY NAME
    SELECT 'lines_by_player' AS layout, stat_id AS row_id, *
    FROM player_game_stats WHERE player_id IN (SELECT player_id FROM best)
    UNION ALL BY NAME
    SELECT 'players_by_team' AS layout, player_id AS row_id, *
    FROM players WHERE team_id IN (SELECT team_id FROM teams WHERE division = 'Guests')
    UNION ALL BY NAME
    SELECT 'games_by_date' AS layout, game_id AS row_id, *
    FROM games WHERE game_date BETWEEN '2021-01-01' AND '2021-01-31'
    UNION ALL BY NAME
    SELECT 'injuries_by_status' AS layout, injury_id AS row_id, *
    FROM injuries WHERE status = 'Out' AND year(report_date) = 2021
    UNION ALL BY NAME
    (SELECT 'metrics_by_rating' AS layout, metric_id AS row_id, *
     FROM advanced_player_metrics ORDER BY offensive_rating DESC NULLS LAST, metric_id LIMIT 10)
)
SELECT layout, row_id, team_id, player_id, game_id, game_date, report_date, points, offensive_rating FROM found
