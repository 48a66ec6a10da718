-- Scaling before the division makes a half exact, so that it rounds away from zero.
SELECT team_id, team,
       round(100 * sum(points) / count(points)) / 100 AS average_points,
       round(100 * sum(rebounds) / count(rebounds)) / 100 AS average_rebounds,
       round(100 * sum(assists) / count(assists)) / 100 AS average_assists,
       round(1000 * sum(field_goals_made) / nullif(sum(field_goals_attempted), 0)) / 1000 AS field_goal_pct
FROM player_game_stats
JOIN team_members USING (player_id)
GROUP BY ALL
