SELECT stat_id, game_id, player_id, minutes_played, points, rebounds, assists, steals, blocks, turnovers,
       field_goals_made, field_goals_attempted, three_points_made, three_points_attempted,
       free_throws_made, free_throws_attempted
FROM numbered_season_lines
JOIN box_minutes USING (layout, api_game_id, row_ordinal)
