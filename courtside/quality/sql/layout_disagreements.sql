WITH last_rows AS (
    SELECT api_game_id, player_id, feed, layout,
           coalesce(COLUMNS('^(points|rebounds|assists|steals|blocks|turnovers|.*_(made|attempted|rate|pct|rating))$'),
                    0) AS '\1'
    FROM aligned_box_rows
    WHERE player_id IS NOT NULL
    QUALIFY row_ordinal = max(row_ordinal) OVER (PARTITION BY layout, api_game_id, feed, player_id)
),
figures AS (
    SELECT api_game_id, player_id, layout, measure, if(feed = 'traditional', trunc(figure), figure) AS figure
    FROM (UNPIVOT last_rows ON COLUMNS(* EXCLUDE (api_game_id, player_id, feed, layout)) INTO NAME measure VALUE figure)
    WHERE (feed = 'advanced') = regexp_matches(measure, '_(rate|pct|rating)$')
)
SELECT api_game_id, player_id, measure,
       max(figure) FILTER (layout = 'v3') AS v3_value, max(figure) FILTER (layout = 'v2') AS v2_value
FROM figures
GROUP BY ALL
HAVING v3_value <> v2_value
