SELECT season, team_id, row_number() OVER (team ORDER BY sum(l.points) DESC, player_id) AS place, player_id,
       count(*) AS games, sum(l.points)::BIGINT AS points,
       sum(l.points) / nullif(sum(sum(l.points)) OVER team, 0) AS points_share
FROM current_lines l
JOIN games g USING (game_id)
JOIN players USING (player_id)
WHERE l.points IS NOT NULL AND season IS NOT NULL AND team_id IS NOT NULL
GROUP BY season, team_id, player_id
WINDOW team AS (PARTITION BY season, team_id)
QUALIFY place <= 3
