SELECT * REPLACE (list_filter([pts], lambda figure: NOT isnan(figure))[1] AS pts)
FROM game_log
WHERE league_id = '00' AND season = '2023-24' AND season_type = 'Regular Season'
