WITH dates AS (
    SELECT api_game_id, max(real_date) AS day FROM log_sides WHERE real_date IS NOT NULL GROUP BY api_game_id
),
numbered AS (
    SELECT player_id, team_id, day,
           row_number() OVER (PARTITION BY player_id ORDER BY day, api_game_id) AS game_no,
           row_number() OVER (PARTITION BY player_id, team_id ORDER BY day, api_game_id) AS team_game_no
    FROM corrected_box_lines
    JOIN dates USING (api_game_id)
)
SELECT player_id, row_number() OVER (PARTITION BY player_id ORDER BY min(game_no)) AS stint_no, team_id,
       min(day) AS first_date, max(day) AS last_date, count(*) AS games
FROM numbered
GROUP BY player_id, team_id, game_no - team_game_no
