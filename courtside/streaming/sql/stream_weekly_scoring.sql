WITH scores AS (
    SELECT *
    FROM log_sides
    WHERE league_id = '00' AND team_id IS NOT NULL AND real_date IS NOT NULL AND pts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY api_game_id, team_id, real_date ORDER BY landed_at DESC, pts DESC) = 1
)
SELECT team_id, date_trunc('week', real_date)::DATE AS week_start, count(*) AS games,
       sum(score)::BIGINT AS points, max(score) AS best_points
FROM scores
GROUP BY ALL
