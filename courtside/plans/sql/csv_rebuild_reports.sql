WITH accepted AS (
    SELECT * FROM delivered_rows WHERE delivery_id IN (SELECT delivery_id FROM csv_rebuild WHERE accepted)
),
named AS (
    SELECT r.*, p.field['first_name'] || ' ' || p.field['last_name'] AS player, t.field['abbreviation'] AS team
    FROM accepted r
    JOIN accepted p
        ON p.delivery_id = r.delivery_id AND p.table_name = 'players' AND p.id = r.field['player_id']::BIGINT
    JOIN accepted t
        ON t.delivery_id = r.delivery_id AND t.table_name = 'teams' AND t.id = p.field['team_id']::BIGINT
)
SELECT l.delivery_id, 'top_scoring' AS report,
       row_number() OVER (PARTITION BY l.delivery_id ORDER BY l.field['points']::BIGINT DESC, l.id) AS row_no,
       player, team, g.field['game_date']::DATE AS game_date, l.field['points']::BIGINT AS points,
       l.field['rebounds']::BIGINT AS rebounds, l.field['assists']::BIGINT AS assists
FROM named l
JOIN accepted g ON g.delivery_id = l.delivery_id AND g.table_name = 'games' AND g.id = l.field['game_id']::BIGINT
QUALIFY row_no <= 5
UNION ALL BY NAME
SELECT delivery_id, 'injuries' AS report,
       row_number() OVER (PARTITION BY delivery_id ORDER BY field['report_date'] DESC, id) AS row_no,
       player, team, field['status'] AS status, field['description'] AS description,
       coalesce(field['expected_return_date'], 'TBD') AS expected_return
FROM named
WHERE field['status'] <> 'Available'
UNION ALL BY NAME
SELECT delivery_id, 'offensive_leaders' AS report,
       row_number() OVER (PARTITION BY delivery_id ORDER BY field['offensive_rating']::DOUBLE DESC, id) AS row_no,
       player, team, field['true_shooting_pct']::DOUBLE AS true_shooting_pct,
       field['player_efficiency_rating']::DOUBLE AS player_efficiency_rating,
       field['offensive_rating']::DOUBLE AS offensive_rating
FROM named
WHERE table_name = 'advanced_player_metrics'
QUALIFY row_no <= 10
