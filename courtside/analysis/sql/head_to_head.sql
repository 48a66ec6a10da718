SELECT team_id AS team_a, opponent_id AS team_b, count(*) AS games,
       count(*) FILTER (won) AS a_wins, count(*) FILTER (NOT won) AS b_wins,
       sum(scored)::BIGINT AS a_points, sum(conceded)::BIGINT AS b_points,
       last(game_date ORDER BY game_date NULLS FIRST, game_id) AS last_game_date,
       last(if(won, team_id, opponent_id) ORDER BY game_date NULLS FIRST, game_id) AS last_winner
FROM team_appearances
WHERE team_id < opponent_id
GROUP BY team_id, opponent_id
