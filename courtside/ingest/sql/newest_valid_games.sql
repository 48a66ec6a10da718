SELECT row_number() OVER (ORDER BY game_date DESC NULLS LAST, api_game_id) AS place, *
FROM ingest_games
QUALIFY place <= 5
