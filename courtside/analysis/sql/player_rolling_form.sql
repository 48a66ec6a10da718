SELECT player_id, game_id, game_date, points, row_number() OVER career AS game_no,
       avg(points) OVER (career ROWS 4 PRECEDING) AS form_points,
       (sum(points) OVER career)::BIGINT AS career_points,
       coalesce(points > max(points) OVER (career ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS new_high
FROM current_lines
JOIN games USING (game_id)
WHERE points IS NOT NULL AND game_date IS NOT NULL
WINDOW career AS (PARTITION BY player_id ORDER BY game_date, game_id)
