SELECT row_number() OVER (ORDER BY points DESC NULLS LAST, stat_id) AS place,
       player, team, game_date, points, rebounds, assists
FROM player_game_stats
JOIN team_members USING (player_id)
JOIN games USING (game_id)
QUALIFY place <= 5
