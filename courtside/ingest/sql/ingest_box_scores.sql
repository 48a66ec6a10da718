SELECT * EXCLUDE (landed_at, has_time) FROM chosen_box_rows
