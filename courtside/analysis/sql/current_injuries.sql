SELECT player_id, player, team, report_date, status, coalesce(expected_return_date::VARCHAR, 'TBD') AS expected_return
FROM daily_statuses
JOIN team_members USING (player_id)
QUALIFY report_date = max(report_date) OVER (PARTITION BY player_id) AND status <> 'Available'
