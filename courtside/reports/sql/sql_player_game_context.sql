SELECT stat_id, player, team, game_date, season, points,
       CASE
           WHEN home_score + away_score + home_team_id + away_team_id IS NULL OR home_team_id = away_team_id THEN NULL
           WHEN team_id = home_team_id THEN if(home_score > away_score, 'win', 'loss')
           WHEN team_id = away_team_id THEN if(home_score > away_score, 'loss', 'win')
       END AS outcome,
       true_shooting_pct, offensive_rating
FROM player_game_stats
JOIN team_members USING (player_id)
JOIN games USING (game_id)
LEFT JOIN current_metrics USING (player_id, season)
