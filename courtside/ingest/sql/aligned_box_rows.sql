-- The distinct rows of both layouts under common names, with NaN as null.
WITH renamed AS (
    SELECT api_game_id, feed, row_ordinal, 'v3' AS layout, person_id AS player_id, team_id,
           first_name, family_name AS last_name, position, minutes_text, landed_at,
           points, rebounds_total AS rebounds, assists, steals, blocks, turnovers,
           field_goals_made, field_goals_attempted,
           three_pointers_made AS three_points_made, three_pointers_attempted AS three_points_attempted,
           free_throws_made, free_throws_attempted,
           usage_percentage AS usage_rate, true_shooting_percentage AS true_shooting_pct,
           pie AS player_efficiency_rating, offensive_rating, defensive_rating
    FROM box_v3
    UNION
    SELECT api_game_id, feed, row_ordinal, 'v2', player_id, team_id,
           words[1], CASE WHEN len(words) > 0 THEN coalesce(array_to_string(words[2:], ' '), '') END,
           'Unknown', min_text, landed_at,
           pts, reb, ast, stl, blk, tov, fgm, fga, fg3m, fg3a, ftm, fta, usg_pct, ts_pct, pie, off_rating, def_rating
    FROM (SELECT *, regexp_extract_all(player_name, '[^\s\v\x{85}\pZ]+') AS words FROM box_v2)
)
SELECT api_game_id, feed, row_ordinal, layout, player_id, team_id, first_name, last_name, position, minutes_text,
       list_filter([COLUMNS('^(points|rebounds|assists|steals|blocks|turnovers|.*_(made|attempted|rate|pct|rating))$')],
                   lambda figure: NOT isnan(figure))[1] AS '\1',
       landed_at,
       coalesce(NOT regexp_full_match(minutes_text, '[\s\pZ]*(0|0:00|PT00M00\.00S)?[\s\pZ]*'), false) AS has_time
FROM renamed
WHERE feed IN ('traditional', 'advanced')
