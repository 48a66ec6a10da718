SELECT player_id, season, position, offensive_rating,
       percent_rank() OVER (PARTITION BY season, position ORDER BY offensive_rating) AS rating_percentile,
       lag(season) OVER career AS previous_season,
       offensive_rating - lag(offensive_rating) OVER career AS rating_change
FROM current_metrics
JOIN players USING (player_id)
WHERE offensive_rating IS NOT NULL
WINDOW career AS (PARTITION BY player_id ORDER BY season)
