SELECT season, row_number() OVER (PARTITION BY season ORDER BY points DESC, stat_id) AS place,
       stat_id, player_id, game_date, points
FROM (SELECT DISTINCT * FROM player_game_stats)
JOIN games USING (game_id)
WHERE points IS NOT NULL AND season IS NOT NULL
QUALIFY place <= 5
