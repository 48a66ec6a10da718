WITH ids AS (
    SELECT api_game_id FROM log_sides UNION SELECT api_game_id FROM box_v3 UNION SELECT api_game_id FROM box_v2
),
logged AS (
    SELECT api_game_id, count(*) AS n, count(DISTINCT side) AS sides FROM log_sides GROUP BY ALL
),
boxed AS (
    SELECT api_game_id, layout, count(*) FILTER (feed = 'traditional') AS traditional,
           count(*) FILTER (feed = 'advanced') AS advanced
    FROM chosen_box_rows
    GROUP BY ALL
)
SELECT api_game_id, coalesce(n, 0) AS log_rows,
       CASE log_rows WHEN 0 THEN 'not_logged' WHEN 1 THEN 'one_row' WHEN 2 THEN if(sides = 2, 'paired', 'bad_sides')
                     ELSE 'too_many_rows' END AS pairing,
       coalesce(layout, 'none') AS layout,
       coalesce(traditional, 0) AS traditional_rows, coalesce(advanced, 0) AS advanced_rows
FROM ids
LEFT JOIN logged USING (api_game_id)
LEFT JOIN boxed USING (api_game_id)
