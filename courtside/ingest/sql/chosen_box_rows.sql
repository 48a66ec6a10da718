-- Each game's box rows in V3 if it has both feeds there, else in V2.
SELECT *
FROM aligned_box_rows
QUALIFY (layout = 'v3') = (count(DISTINCT feed) FILTER (layout = 'v3') OVER (PARTITION BY api_game_id) = 2)
