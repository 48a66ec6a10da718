WITH last_advanced AS (
    SELECT api_game_id, player_id, coalesce(COLUMNS('^(usage_rate|true_shooting_pct|.*_rating)$'), 0) AS '\1'
    FROM chosen_box_rows
    WHERE feed = 'advanced'
    QUALIFY row_ordinal = max(row_ordinal) OVER (PARTITION BY api_game_id, player_id)
),
figures AS (
    UNPIVOT last_advanced ON COLUMNS(* EXCLUDE (api_game_id, player_id)) INTO NAME metric VALUE figure
),
-- Each mean in units of its last decimal place, as a fraction of integers.
fractions AS (
    SELECT player_id, metric, min(stat_id) AS first_line,
           if(metric IN ('offensive_rating', 'defensive_rating'), 10, 1000) AS scale,
           sum(round(figure * 1000000)::BIGINT) * scale AS above, count(*) * 1000000 AS below
    FROM numbered_season_lines
    JOIN figures USING (api_game_id, player_id)
    GROUP BY player_id, metric
),
means AS (
    SELECT player_id, first_line, metric, abs(above) // below AS units,
           sign(above) * (units + (2 * (abs(above) % below) + units % 2 > below)::INT) / scale AS mean
    FROM fractions
)
SELECT row_number() OVER (ORDER BY first_line) AS metric_id, player_id, '2023-24' AS season,
       max(mean) FILTER (metric = 'usage_rate') AS usage_rate,
       max(mean) FILTER (metric = 'true_shooting_pct') AS true_shooting_pct,
       max(mean) FILTER (metric = 'player_efficiency_rating') AS player_efficiency_rating,
       max(mean) FILTER (metric = 'offensive_rating') AS offensive_rating,
       max(mean) FILTER (metric = 'defensive_rating') AS defensive_rating
FROM means
GROUP BY player_id, first_line
