SELECT player_id, team_id, first_name, last_name, position, NULL::BIGINT AS height_inches, NULL::BIGINT AS weight_lbs
FROM numbered_season_lines
QUALIFY stat_id = min(stat_id) OVER (PARTITION BY player_id)
