SELECT least(floor(minutes_played / 6) * 6, 48)::BIGINT AS band_start, count(*) AS lines,
       avg(points) AS average_points, median(points) AS median_points,
       stddev_samp(points) AS points_standard_deviation,
       sum(points) / nullif(sum(minutes_played), 0) AS points_per_minute
FROM player_game_stats
WHERE points IS NOT NULL AND minutes_played >= 0
GROUP BY ALL
