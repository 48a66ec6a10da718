SELECT season, count(DISTINCT api_game_id) AS games, count(player_id) AS lines,
       count(DISTINCT player_id) AS players, coalesce(sum(points), 0)::BIGINT AS points
FROM paired_games
LEFT JOIN (SELECT * FROM counted_box_rows WHERE has_time) USING (api_game_id)
WHERE league_id = '00' AND season_type = 'Regular Season'
GROUP BY season
