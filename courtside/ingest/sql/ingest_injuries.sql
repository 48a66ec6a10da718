SELECT * FROM injuries WHERE player_id IN (SELECT player_id FROM numbered_season_lines)
