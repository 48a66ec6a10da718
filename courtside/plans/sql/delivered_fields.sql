-- One row per delivered record and declared column. `fitting` is the text to cast, or null if it fails its type.
WITH declared AS (
    SELECT table_name, column_name, lower(data_type) AS expected_type
    FROM information_schema.columns
    WHERE table_name IN ('teams', 'players', 'games', 'player_game_stats', 'injuries', 'advanced_player_metrics')
),
split AS (
    SELECT delivery_id, file_name, record_no,
           [if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM csv_records
),
texts AS (
    SELECT r.delivery_id, table_name, r.record_no, column_name, expected_type,
           nullif(r.fields[list_position(h.fields, column_name)], '') AS raw_text,
           regexp_replace(raw_text, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS bare
    FROM split r
    JOIN declared ON r.file_name = table_name || '.csv'
    LEFT JOIN (SELECT * FROM split WHERE record_no = 0) h USING (delivery_id, file_name)
    WHERE r.record_no <> 0
)
SELECT * EXCLUDE (bare),
       CASE
           WHEN expected_type = 'varchar' THEN raw_text
           WHEN expected_type = 'date' AND regexp_full_match(raw_text, '\d{4}-\d\d-\d\d') AND raw_text >= '0001'
               THEN try_cast(raw_text AS DATE)::VARCHAR
           WHEN expected_type = 'double' AND regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)') THEN bare
           WHEN expected_type = 'bigint' AND regexp_full_match(bare, '[+-]?(\d+(\.0*)?|\.0+)')
               THEN try_cast(bare AS BIGINT)::VARCHAR
       END AS fitting
FROM texts
