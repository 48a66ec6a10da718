WITH rested AS (
    SELECT *, game_date - lag(game_date) OVER (PARTITION BY season, team_id ORDER BY game_date, game_id) AS rest
    FROM team_appearances
    WHERE season IS NOT NULL AND game_date IS NOT NULL
)
SELECT season, venue, if(rest > 7, 7, rest) AS gap_days, count(*) AS appearances, count(*) FILTER (won) AS wins,
       avg(scored - conceded) AS average_margin
FROM rested
GROUP BY ALL
