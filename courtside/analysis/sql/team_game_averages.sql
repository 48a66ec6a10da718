SELECT team_id, count(DISTINCT api_game_id) AS games,
       sum(points) / games AS points_per_game, sum(rebounds) / games AS rebounds_per_game,
       sum(assists) / games AS assists_per_game, sum(turnovers) / games AS turnovers_per_game,
       sum(field_goals_made) / nullif(sum(field_goals_attempted), 0) AS field_goal_pct,
       sum(three_points_made) / nullif(sum(three_points_attempted), 0) AS three_point_pct,
       sum(free_throws_made) / nullif(sum(free_throws_attempted), 0) AS free_throw_pct,
       max(game_points)::BIGINT AS best_points
FROM (SELECT *, sum(points) OVER (PARTITION BY team_id, api_game_id) AS game_points FROM corrected_box_lines)
GROUP BY team_id
