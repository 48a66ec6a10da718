-- The played rows of the imported season, numbered from the newest game.
SELECT row_number() OVER (ORDER BY g.game_date DESC NULLS LAST, api_game_id, row_ordinal) AS stat_id, g.game_id, r.*
FROM counted_box_rows r
JOIN ingest_games g USING (api_game_id)
WHERE has_time
