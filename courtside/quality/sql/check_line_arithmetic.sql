WITH checked AS (
    SELECT DISTINCT stat_id, game_id, player_id,
           least(*COLUMNS(* EXCLUDE (stat_id, game_id, player_id))) < 0 AS negative,
           field_goals_made > field_goals_attempted OR three_points_made > three_points_attempted
               OR free_throws_made > free_throws_attempted AS made_over_attempted,
           three_points_made > field_goals_made OR three_points_attempted > field_goals_attempted
               AS threes_over_field_goals,
           points <> 2 * field_goals_made + three_points_made + free_throws_made AS points_mismatch
    FROM player_game_stats
)
SELECT stat_id, rule, game_id, player_id
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (stat_id, game_id, player_id)) INTO NAME rule VALUE broken)
WHERE broken
