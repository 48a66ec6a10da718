-- One row per delivered record: its fields by name, its keys and the first rule that it breaks on its own.
WITH gathered AS (
    SELECT delivery_id, table_name, record_no, map(list(column_name), list(fitting)) AS field,
           bool_or(fitting IS NULL AND raw_text IS NOT NULL) AS mistyped,
           count(*) FILTER (fitting IS NULL AND raw_text IS NOT NULL) AS failed_fields,
           bool_or(fitting IS NULL AND column_name NOT IN ('height_inches', 'weight_lbs', 'expected_return_date'))
               AS incomplete
    FROM delivered_fields
    GROUP BY ALL
)
SELECT *,
       field[CASE table_name WHEN 'teams' THEN 'team_id' WHEN 'players' THEN 'player_id' WHEN 'games' THEN 'game_id'
                             WHEN 'player_game_stats' THEN 'stat_id' WHEN 'injuries' THEN 'injury_id'
                             ELSE 'metric_id' END]::BIGINT AS id,
       CASE table_name
           WHEN 'teams' THEN field['abbreviation']
           WHEN 'player_game_stats' THEN field['game_id'] || '|' || field['player_id']
           WHEN 'advanced_player_metrics' THEN field['player_id'] || '|' || field['season']
       END AS unique_key,
       list_filter(CASE table_name
           WHEN 'teams' THEN []
           WHEN 'players' THEN ['teams ' || field['team_id']]
           WHEN 'games' THEN ['teams ' || field['home_team_id'], 'teams ' || field['away_team_id']]
           ELSE ['games ' || field['game_id'], 'players ' || field['player_id']]
       END, lambda parent: parent IS NOT NULL) AS parents,
       CASE
           WHEN mistyped THEN 'type'
           WHEN incomplete THEN 'required'
           WHEN field['conference'] NOT IN ('East', 'West') THEN 'allowed_value'
           WHEN field['status'] NOT IN ('Available', 'Questionable', 'Doubtful', 'Out') THEN 'allowed_value'
           WHEN field['home_team_id'] = field['away_team_id'] THEN 'distinct_teams'
       END AS own_fault
FROM gathered
