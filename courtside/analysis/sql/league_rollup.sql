SELECT season,
       CASE grouping(conference, division, team_id)
           WHEN 0 THEN 'team' WHEN 1 THEN 'division' WHEN 3 THEN 'conference' ELSE 'league' END AS tier,
       conference, division, team_id, count(*) AS lines, count(DISTINCT player_id) AS players,
       avg(points) AS average_points, sum(field_goals_made) / nullif(sum(field_goals_attempted), 0) AS field_goal_pct
FROM player_game_stats
JOIN games USING (game_id)
JOIN team_members USING (player_id)
WHERE season IS NOT NULL
GROUP BY season, ROLLUP (conference, division, team_id)
