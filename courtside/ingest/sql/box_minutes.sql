WITH spellings AS (
    SELECT *, '[\s\pZ]*([+-]?\d+)[\s\pZ]*' AS whole, '[\s\pZ]*([+-]?(?:\d+\.?\d*|\.\d+))[\s\pZ]*' AS number
    FROM aligned_box_rows
    WHERE feed = 'traditional'
),
parts AS (
    SELECT *,
           regexp_extract(minutes_text, '^PT' || whole || 'M', 1) AS iso_minutes,
           if(contains(minutes_text, 'S'), regexp_extract(minutes_text, '^[^M]*M' || number || 'S', 1), '0')
               AS iso_seconds,
           regexp_extract(minutes_text, '^' || whole || ':', 1) AS clock_minutes,
           regexp_extract(minutes_text, '^[^:]*:' || whole || '$', 1) AS clock_seconds,
           regexp_extract(minutes_text, '^' || number || '$', 1) AS plain
    FROM spellings
)
SELECT layout, api_game_id, row_ordinal, has_time,
       CASE
           WHEN minutes_text LIKE 'PT%M%'
               THEN coalesce(round(try_cast(iso_minutes AS DOUBLE) + try_cast(iso_seconds AS DOUBLE) / 60, 2), 0)
           WHEN minutes_text LIKE '%:%'
               THEN round(try_cast(clock_minutes AS DOUBLE) + try_cast(clock_seconds AS DOUBLE) / 60, 2)
           ELSE coalesce(try_cast(plain AS DOUBLE), 0)
       END AS minutes_played
FROM parts
