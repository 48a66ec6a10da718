-- Each player's last traditional row of a game, if it has playing time and a team.
SELECT *
FROM counted_box_rows
QUALIFY row_ordinal = max(row_ordinal) OVER (PARTITION BY api_game_id, player_id) AND has_time AND team_id IS NOT NULL
