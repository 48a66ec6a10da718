WITH offered AS (
    SELECT id AS game_id, field['game_date']::DATE AS game_date, field['season'] AS season,
           field['home_team_id']::BIGINT AS home_team_id, field['away_team_id']::BIGINT AS away_team_id,
           field['home_score']::BIGINT AS home_score, field['away_score']::BIGINT AS away_score, delivery_id, record_no
    FROM delivered_rows
    WHERE table_name = 'games' AND own_fault IS NULL
)
SELECT *, NULL::BIGINT AS delivery_id FROM games
UNION ALL
SELECT * EXCLUDE (record_no)
FROM offered
WHERE home_team_id IN (SELECT team_id FROM teams) AND away_team_id IN (SELECT team_id FROM teams)
  AND game_id NOT IN (SELECT game_id FROM games)
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY delivery_id, record_no) = 1
