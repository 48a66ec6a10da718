WITH numbered AS (
    SELECT season, team_id, won,
           row_number() OVER (PARTITION BY season, team_id ORDER BY game_date, game_id) AS game_no,
           row_number() OVER (PARTITION BY season, team_id, won ORDER BY game_date, game_id) AS result_no
    FROM team_appearances
    WHERE season IS NOT NULL AND game_date IS NOT NULL
),
runs AS (
    SELECT season, team_id, if(won, count(*), -count(*)) AS streak, max(game_no) AS last_game
    FROM numbered
    GROUP BY season, team_id, won, game_no - result_no
)
SELECT season, team_id, max(last_game) AS games, greatest(max(streak), 0) AS longest_wins,
       greatest(max(-streak), 0) AS longest_losses, arg_max(streak, last_game) AS final_streak
FROM runs
GROUP BY ALL
