SELECT row_number() OVER (ORDER BY points DESC NULLS LAST, stat_id) AS place, player_id, game_id, points
FROM player_game_stats
QUALIFY place <= 5
