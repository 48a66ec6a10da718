SELECT player_id, season, count(*) AS games, sum(l.minutes_played) AS minutes_played,
       sum(l.points)::BIGINT AS points, sum(l.rebounds)::BIGINT AS rebounds, sum(l.assists)::BIGINT AS assists,
       avg(l.points) AS points_per_game,
       sum(field_goals_made) / nullif(sum(field_goals_attempted), 0) AS field_goal_pct,
       sum(l.points) / nullif(2 * (sum(field_goals_attempted) + 0.44 * sum(free_throws_attempted)), 0)::DOUBLE
           AS true_shooting_pct,
       count(*) FILTER (list_sort([l.points, l.rebounds, l.assists, steals, blocks])[4] >= 10) AS double_doubles
FROM (SELECT coalesce(COLUMNS(*), 0) AS '\0' FROM current_lines) l
JOIN games g USING (game_id)
WHERE season IS NOT NULL
GROUP BY player_id, season
