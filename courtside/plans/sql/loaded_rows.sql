-- The ids that the import with quarantine loads. Each of three passes checks against what the last one loaded.
WITH RECURSIVE sound AS (
    SELECT DISTINCT * FROM built_rows WHERE NOT faulty
),
passes AS (
    SELECT 0 AS pass, 'start' AS table_name, 0::BIGINT AS id
    UNION ALL
    SELECT pass + 1, table_name, id
    FROM (
        SELECT pass, s.table_name, s.id, s.unique_key
        FROM (SELECT *, unnest(parents || ['start 0']) AS parent FROM sound) s
        JOIN passes p ON parent = p.table_name || ' ' || p.id
        GROUP BY pass, s.table_name, s.id, s.unique_key, whole_row, parents
        HAVING count(*) = len(parents) + 1
        UNION ALL
        SELECT pass, table_name, id, NULL FROM passes WHERE table_name = 'start'
    )
    WHERE pass < 3
    QUALIFY CASE table_name
        WHEN 'player_game_stats' THEN id = max(id) OVER (PARTITION BY table_name, unique_key)
        ELSE count(*) OVER (PARTITION BY table_name, id) = 1
            AND count(unique_key) OVER (PARTITION BY table_name, unique_key) <= 1
    END
)
SELECT table_name, id FROM passes WHERE pass = 3 AND table_name <> 'start'
