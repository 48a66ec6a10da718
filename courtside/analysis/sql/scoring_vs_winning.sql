WITH shares AS (
    SELECT team_id, count(*) FILTER (won) / count(*) AS y FROM team_appearances GROUP BY team_id
),
scoring AS (
    SELECT team_id, sum(points) / count(points) AS average_points,
           sum(field_goals_made) / nullif(sum(field_goals_attempted), 0) AS field_goal_pct
    FROM player_game_stats
    JOIN team_members USING (player_id)
    GROUP BY team_id
),
observed AS (
    SELECT *
    FROM (UNPIVOT scoring ON average_points, field_goal_pct INTO NAME measure VALUE x)
    JOIN shares USING (team_id)
)
SELECT measure, count(x) AS teams,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept
FROM unnest(['average_points', 'field_goal_pct']) AS measures(measure)
LEFT JOIN observed USING (measure)
GROUP BY measure
