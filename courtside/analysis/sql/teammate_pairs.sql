WITH pairs AS (
    SELECT team_id, a.player_id AS player_a, b.player_id AS player_b, count(*) AS games,
           sum(a.points + b.points)::BIGINT AS points
    FROM corrected_box_lines a
    JOIN corrected_box_lines b USING (api_game_id, team_id)
    WHERE a.player_id < b.player_id
    GROUP BY ALL
)
SELECT team_id, row_number() OVER (PARTITION BY team_id ORDER BY points DESC, player_a, player_b) AS place,
       player_a, player_b, games, points
FROM pairs
QUALIFY place <= 5
