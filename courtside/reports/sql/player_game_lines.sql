SELECT player, team, minutes_played, points, rebounds, assists, turnovers
FROM player_game_stats
JOIN team_members USING (player_id)
