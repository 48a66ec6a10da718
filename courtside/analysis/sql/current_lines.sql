-- Per game and player, the line entered last.
SELECT *
FROM player_game_stats
WHERE game_id IS NOT NULL AND player_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY game_id, player_id ORDER BY stat_id DESC) = 1
