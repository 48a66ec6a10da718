WITH sightings AS (
    SELECT id AS player_id, delivery_id, field['team_id']::BIGINT AS team_id, field['position'] AS position
    FROM delivered_rows
    WHERE table_name = 'players' AND id IS NOT NULL
    QUALIFY record_no = max(record_no) OVER (PARTITION BY id, delivery_id)
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY delivery_id)
                  - row_number() OVER (PARTITION BY player_id, team_id, position ORDER BY delivery_id) AS island
    FROM sightings
)
SELECT player_id, row_number() OVER versions AS version_no, team_id, position, min(delivery_id) AS from_delivery,
       lead(min(delivery_id)) OVER versions AS to_delivery, count(*) AS deliveries
FROM numbered
GROUP BY player_id, team_id, position, island
WINDOW versions AS (PARTITION BY player_id ORDER BY min(delivery_id))
