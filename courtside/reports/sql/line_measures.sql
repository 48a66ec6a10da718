-- One row per line of the statistical data set and measure that it has.
UNPIVOT (SELECT row_number() OVER () AS line_no, COLUMNS(* EXCLUDE (player, team))::DOUBLE FROM player_game_lines)
ON COLUMNS(* EXCLUDE (line_no)) INTO NAME measure VALUE figure
