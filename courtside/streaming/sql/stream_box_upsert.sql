SELECT api_game_id, player_id, row_ordinal, team_id, minutes_text,
       coalesce(trunc(COLUMNS('^(points|rebounds|assists|steals|blocks|turnovers|.*_made|.*_attempted)$')), 0)::BIGINT
           AS '\1'
FROM aligned_box_rows
WHERE layout = 'v3' AND feed = 'traditional' AND player_id IS NOT NULL
QUALIFY row_ordinal = max(row_ordinal) OVER (PARTITION BY api_game_id, player_id) AND has_time
