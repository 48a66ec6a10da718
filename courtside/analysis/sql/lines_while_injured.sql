SELECT l.player_id, game_id, game_date, report_date, status, minutes_played, points
FROM current_lines l
JOIN games USING (game_id)
JOIN daily_statuses d ON d.player_id = l.player_id AND report_date <= game_date
QUALIFY report_date = max(report_date) OVER (PARTITION BY l.player_id, game_id) AND status <> 'Available'
