SELECT player, count(points) AS games,
       round_even(sum(points) / count(points) * 100, 0) / 100 AS average_points,
       round_even(stddev_samp(points) * 100, 0) / 100 AS points_standard_deviation,
       round_even(sum(rebounds) / count(rebounds) * 100, 0) / 100 AS average_rebounds,
       round_even(sum(assists) / count(assists) * 100, 0) / 100 AS average_assists
FROM player_game_lines
WHERE player IS NOT NULL
GROUP BY player
