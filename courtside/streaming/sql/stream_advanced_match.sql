SELECT t.api_game_id, t.row_ordinal, t.player_id, coalesce(trunc(t.points), 0)::BIGINT AS points,
       a.row_ordinal IS NOT NULL AS matched,
       CASE WHEN a.row_ordinal IS NOT NULL THEN coalesce(a.usage_rate, 0) END AS usage_rate,
       CASE WHEN a.row_ordinal IS NOT NULL THEN coalesce(a.offensive_rating, 0) END AS offensive_rating
FROM aligned_box_rows t
LEFT JOIN (SELECT * FROM aligned_box_rows WHERE layout = 'v3' AND feed = 'advanced') a
    ON a.api_game_id = t.api_game_id AND a.player_id = t.player_id
   AND a.landed_at BETWEEN t.landed_at - INTERVAL 24 HOURS AND t.landed_at + INTERVAL 24 HOURS
WHERE t.layout = 'v3' AND t.feed = 'traditional' AND t.player_id IS NOT NULL AND t.has_time
QUALIFY row_number() OVER (PARTITION BY t.api_game_id, t.row_ordinal ORDER BY a.row_ordinal DESC) = 1
