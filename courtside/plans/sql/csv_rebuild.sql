WITH present AS (
    SELECT delivery_id, list(table_name || ' ' || id) AS ids FROM delivered_rows GROUP BY delivery_id
),
checked AS (
    SELECT delivery_id, table_name,
           own_fault IS NOT NULL OR NOT list_has_all(ids, parents)
               OR count(id) OVER (PARTITION BY delivery_id, table_name, id) > 1
               OR count(unique_key) OVER (PARTITION BY delivery_id, table_name, unique_key) > 1 AS bad
    FROM delivered_rows
    JOIN present USING (delivery_id)
),
expected AS (
    SELECT DISTINCT delivery_id,
           unnest(['teams', 'players', 'games', 'player_game_stats', 'injuries', 'advanced_player_metrics'])
               AS table_name
    FROM csv_records
),
counted AS (
    SELECT delivery_id, table_name, count(bad) AS records, count(*) FILTER (bad) AS bad_records
    FROM expected
    LEFT JOIN checked USING (delivery_id, table_name)
    GROUP BY ALL
)
SELECT *, sum(bad_records) OVER (PARTITION BY delivery_id) = 0 AS accepted, if(accepted, records, 0) AS rows_loaded
FROM counted
