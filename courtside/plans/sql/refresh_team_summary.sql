WITH played AS (
    SELECT *
    FROM player_game_stats
    JOIN games USING (game_id)
    JOIN team_members USING (player_id)
)
SELECT through_season, team_id, count(*) AS lines, avg(points) AS average_points, avg(rebounds) AS average_rebounds,
       avg(assists) AS average_assists, sum(field_goals_made) / nullif(sum(field_goals_attempted), 0) AS field_goal_pct
FROM played
JOIN (SELECT DISTINCT season AS through_season FROM played) ON season <= through_season
GROUP BY ALL
