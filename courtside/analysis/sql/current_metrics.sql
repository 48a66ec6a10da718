-- Per player and season, the metrics entered last.
SELECT *
FROM advanced_player_metrics
WHERE player_id IS NOT NULL AND season IS NOT NULL
QUALIFY metric_id = max(metric_id) OVER (PARTITION BY player_id, season)
