SELECT * EXCLUDE (severity), min(report_date) OVER (PARTITION BY player_id) AS first_report_date
FROM daily_statuses
QUALIFY report_date = max(report_date) OVER (PARTITION BY player_id)
