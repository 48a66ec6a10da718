SELECT player_id, coalesce(a.venue, 'unknown') AS venue,
       CASE won WHEN true THEN 'win' WHEN false THEN 'loss' ELSE 'unknown' END AS outcome,
       count(*) AS games, avg(points) AS average_points, avg(rebounds) AS average_rebounds,
       avg(assists) AS average_assists
FROM current_lines
JOIN players USING (player_id)
LEFT JOIN team_appearances a USING (game_id, team_id)
WHERE game_id IN (SELECT game_id FROM team_appearances)
GROUP BY ALL
