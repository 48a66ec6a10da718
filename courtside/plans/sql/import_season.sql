WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY table_name, whole_row) AS row_no FROM built_rows
),
orphans AS (
    SELECT row_no
    FROM (SELECT row_no, unnest(parents) AS parent FROM numbered)
    ANTI JOIN built_rows ON parent = table_name || ' ' || id
),
checked AS (
    SELECT table_name,
           faulty OR row_no IN (FROM orphans) OR count(id) OVER (PARTITION BY table_name, id) > 1
               OR count(unique_key) OVER (PARTITION BY table_name, unique_key) > 1 AS bad
    FROM numbered
),
counted AS (
    SELECT table_name, count(bad) AS rows_built, count(*) FILTER (bad) AS bad_rows
    FROM unnest(['teams', 'players', 'games', 'player_game_stats', 'injuries', 'advanced_player_metrics']) t(table_name)
    LEFT JOIN checked USING (table_name)
    GROUP BY ALL
)
SELECT *, bool_and(bad_rows = 0 AND (table_name <> 'games' OR rows_built > 0)) OVER () AS published,
       if(published, rows_built, 0) AS rows_loaded
FROM counted
