-- The game log's rows that have a game id, with their side, real date and score.
-- NaN is tested inside a list because DuckDB answers a bare isnan from Parquet statistics, which leave NaN out.
SELECT * REPLACE (list_filter([pts], lambda figure: NOT isnan(figure))[1] AS pts),
       CASE WHEN contains(matchup, ' vs. ') THEN 'home' WHEN contains(matchup, ' @ ') THEN 'away' END AS side,
       CASE WHEN regexp_full_match(game_date, '\d{4}-\d\d-\d\d') AND game_date >= '0001'
            THEN try_cast(game_date AS DATE) END AS real_date,
       try_cast(trunc(pts) AS BIGINT) AS score
FROM game_log
WHERE api_game_id IS NOT NULL
