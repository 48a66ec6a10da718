WITH checked AS (
    SELECT 'teams' AS table_name, count(team_id) OVER (PARTITION BY team_id) <> 1 AS primary_key,
           abbreviation || team_name || conference || division IS NULL AS required,
           count(abbreviation) OVER (PARTITION BY abbreviation) > 1 AS "unique",
           conference NOT IN ('East', 'West') AS allowed_value
    FROM teams
    UNION ALL BY NAME
    SELECT 'players' AS table_name, count(player_id) OVER (PARTITION BY player_id) <> 1 AS primary_key,
           team_id || first_name || last_name || position IS NULL AS required,
           team_id IS NOT NULL AND team_id NOT IN (SELECT team_id FROM teams) AS foreign_key
    FROM players
    UNION ALL BY NAME
    SELECT 'games' AS table_name, count(game_id) OVER (PARTITION BY game_id) <> 1 AS primary_key,
           season || game_date || home_team_id || away_team_id || home_score || away_score IS NULL AS required,
           home_team_id = away_team_id AS distinct_teams,
           home_team_id IS NOT NULL AND home_team_id NOT IN (SELECT team_id FROM teams)
               OR away_team_id IS NOT NULL AND away_team_id NOT IN (SELECT team_id FROM teams) AS foreign_key
    FROM games
    UNION ALL BY NAME
    SELECT 'player_game_stats' AS table_name, count(stat_id) OVER (PARTITION BY stat_id) <> 1 AS primary_key,
           list_count([*COLUMNS(* EXCLUDE (stat_id))]) < 15 AS required,
           count(game_id + player_id) OVER (PARTITION BY game_id, player_id) > 1 AS "unique",
           game_id IS NOT NULL AND game_id NOT IN (SELECT game_id FROM games)
               OR player_id IS NOT NULL AND player_id NOT IN (SELECT player_id FROM players) AS foreign_key
    FROM player_game_stats
    UNION ALL BY NAME
    SELECT 'injuries' AS table_name, count(injury_id) OVER (PARTITION BY injury_id) <> 1 AS primary_key,
           status || description || player_id || report_date IS NULL AS required,
           status NOT IN ('Available', 'Questionable', 'Doubtful', 'Out') AS allowed_value,
           player_id IS NOT NULL AND player_id NOT IN (SELECT player_id FROM players) AS foreign_key
    FROM injuries
    UNION ALL BY NAME
    SELECT 'advanced_player_metrics' AS table_name, count(metric_id) OVER (PARTITION BY metric_id) <> 1 AS primary_key,
           season || player_id || usage_rate || true_shooting_pct || player_efficiency_rating || offensive_rating
               || defensive_rating IS NULL AS required,
           count(season || player_id) OVER (PARTITION BY player_id, season) > 1 AS "unique",
           player_id IS NOT NULL AND player_id NOT IN (SELECT player_id FROM players) AS foreign_key
    FROM advanced_player_metrics
),
rules(table_name, others) AS (
    VALUES ('teams', ['unique', 'allowed_value']), ('players', ['foreign_key']),
           ('games', ['distinct_teams', 'foreign_key']), ('player_game_stats', ['unique', 'foreign_key']),
           ('injuries', ['allowed_value', 'foreign_key']), ('advanced_player_metrics', ['unique', 'foreign_key'])
),
verdicts AS (
    UNPIVOT (SELECT table_name, coalesce(COLUMNS(* EXCLUDE (table_name)), false) AS '\0' FROM checked)
    ON COLUMNS(* EXCLUDE (table_name)) INTO NAME rule VALUE broken
)
SELECT table_name, rule, count(broken) AS rows_checked, count(*) FILTER (broken) AS bad_rows
FROM (SELECT table_name, unnest(['required', 'primary_key'] || others) AS rule FROM rules)
LEFT JOIN verdicts USING (table_name, rule)
GROUP BY ALL
