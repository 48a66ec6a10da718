SELECT row_number() OVER (ORDER BY offensive_rating DESC NULLS LAST, metric_id) AS place, player, team,
       metrics.* EXCLUDE (metric_id, player_id, season)
FROM advanced_player_metrics metrics
JOIN team_members USING (player_id)
