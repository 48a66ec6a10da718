-- Per player and report date, the most severe status (1 is Available) and its latest expected return.
SELECT player_id, report_date, status, expected_return_date,
       list_position(['Available', 'Questionable', 'Doubtful', 'Out'], status) AS severity
FROM injuries
WHERE player_id IS NOT NULL AND report_date IS NOT NULL AND severity > 0
QUALIFY row_number() OVER (
    PARTITION BY player_id, report_date ORDER BY severity DESC, expected_return_date DESC NULLS LAST) = 1
