SELECT player_id, team, count(points) AS games, avg(points) AS average_points,
       stddev_samp(points) AS points_standard_deviation, avg(rebounds) AS average_rebounds,
       avg(assists) AS average_assists
FROM (SELECT DISTINCT * FROM player_game_stats)
JOIN team_members USING (player_id)
GROUP BY ALL
