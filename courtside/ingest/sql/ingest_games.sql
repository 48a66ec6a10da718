SELECT api_game_id,
       CASE WHEN regexp_full_match(api_game_id, '\d{1,18}') THEN api_game_id::BIGINT END AS game_id,
       game_date, season, home_team_id, away_team_id, home_score, away_score
FROM paired_games
WHERE league_id = '00' AND season = '2023-24' AND season_type = 'Regular Season'
