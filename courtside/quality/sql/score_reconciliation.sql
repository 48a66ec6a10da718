WITH logged AS (
    SELECT api_game_id, team_id, score AS log_points
    FROM log_sides
    WHERE team_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY api_game_id, team_id ORDER BY landed_at DESC, pts DESC NULLS LAST) = 1
),
summed AS (
    SELECT api_game_id, team_id, sum(points)::BIGINT AS box_points FROM corrected_box_lines GROUP BY ALL
)
SELECT api_game_id, team_id, log_points, box_points,
       CASE WHEN log_points IS NULL OR box_points IS NULL THEN 'incomplete'
            WHEN log_points = box_points THEN 'equal' ELSE 'different' END AS verdict
FROM logged
FULL JOIN summed USING (api_game_id, team_id)
