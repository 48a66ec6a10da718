SELECT delivery_id, record_no, id AS stat_id, field['game_id']::BIGINT AS game_id,
       field['player_id']::BIGINT AS player_id, field['minutes_played']::DOUBLE AS minutes_played,
       field['points']::BIGINT AS points, field['rebounds']::BIGINT AS rebounds, field['assists']::BIGINT AS assists,
       field['steals']::BIGINT AS steals, field['blocks']::BIGINT AS blocks, field['turnovers']::BIGINT AS turnovers,
       field['field_goals_made']::BIGINT AS field_goals_made,
       field['field_goals_attempted']::BIGINT AS field_goals_attempted,
       field['three_points_made']::BIGINT AS three_points_made,
       field['three_points_attempted']::BIGINT AS three_points_attempted,
       field['free_throws_made']::BIGINT AS free_throws_made,
       field['free_throws_attempted']::BIGINT AS free_throws_attempted,
       failed_fields
FROM delivered_rows
WHERE table_name = 'player_game_stats'
