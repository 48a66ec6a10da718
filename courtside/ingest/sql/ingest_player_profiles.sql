WITH first_rows AS (
    SELECT *, regexp_extract(height, '^\s*(\+?\d{1,9})\s*-\s*([+-]?\d{1,9})\s*$', ['feet', 'inches']) AS tall
    FROM player_profiles
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY row_ordinal) = 1
)
SELECT player_id, team_id, first_name, last_name, coalesce(nullif(f.position, ''), 'Unknown') AS position,
       12 * try_cast(tall.feet AS BIGINT) + try_cast(tall.inches AS BIGINT) AS height_inches,
       try_cast(regexp_extract(weight, '^\s*([+-]?\d{1,9})\s*$', 1) AS BIGINT) AS weight_lbs
FROM ingest_players
LEFT JOIN first_rows f USING (player_id)
