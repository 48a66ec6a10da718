-- The players' traditional rows in the chosen layout, with whole counts.
SELECT api_game_id, row_ordinal, layout, player_id, team_id, first_name, last_name, position, has_time,
       coalesce(trunc(COLUMNS('^(points|rebounds|assists|steals|blocks|turnovers|.*_made|.*_attempted)$')), 0)::BIGINT
           AS '\1'
FROM chosen_box_rows
WHERE feed = 'traditional' AND player_id IS NOT NULL
