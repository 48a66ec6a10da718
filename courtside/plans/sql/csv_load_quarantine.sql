-- Each pass checks every record against what the previous pass loaded. Three passes settle three generations.
WITH RECURSIVE passes AS (
    SELECT 0 AS pass, delivery_id, table_name, id, 'loaded' AS outcome FROM delivered_rows
    UNION ALL
    SELECT pass + 1, delivery_id, table_name, id,
           coalesce(late_fault,
                    if(unique_key IS NOT NULL
                           AND record_no > min(record_no) OVER (
                               PARTITION BY delivery_id, table_name, late_fault, unique_key),
                       'unique', 'loaded'))
    FROM (
        SELECT *, coalesce(own_fault, if(list_has_all(ids, parents), NULL, 'foreign_key')) AS fault,
               coalesce(fault, if(record_no > min(record_no) OVER (PARTITION BY delivery_id, table_name, fault, id),
                                  'primary_key', NULL)) AS late_fault
        FROM delivered_rows
        JOIN (SELECT pass, delivery_id, list(if(outcome = 'loaded', table_name || ' ' || id, '')) AS ids
              FROM passes WHERE pass < 3 GROUP BY ALL) USING (delivery_id)
    )
)
SELECT delivery_id, table_name, outcome, count(*) AS records FROM passes WHERE pass = 3 GROUP BY ALL
