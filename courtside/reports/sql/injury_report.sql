SELECT player, team, report_date, status, description, coalesce(expected_return_date::VARCHAR, 'TBD') AS expected_return
FROM injuries
JOIN team_members USING (player_id)
WHERE status <> 'Available'
