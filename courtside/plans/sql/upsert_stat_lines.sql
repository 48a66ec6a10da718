WITH delivered AS (
    SELECT * EXCLUDE (delivery_id, record_no, failed_fields)
    FROM csv_read_stat_lines
    WHERE COLUMNS(*) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY game_id, player_id ORDER BY delivery_id DESC, record_no DESC) = 1
)
SELECT d.*, CASE WHEN t.stat_id IS NULL THEN 'inserted' WHEN d IS NOT DISTINCT FROM t THEN 'unchanged'
                 ELSE 'updated' END AS action
FROM delivered d
LEFT JOIN current_lines t ON t.game_id = d.game_id AND t.player_id = d.player_id
UNION ALL
SELECT *, 'kept' FROM current_lines ANTI JOIN delivered USING (game_id, player_id)
