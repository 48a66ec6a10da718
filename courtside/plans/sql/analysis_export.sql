SELECT 'roster' AS report, 'player_id,player,position,team' AS header, count(*) AS row_count FROM roster
UNION ALL
SELECT 'top_scoring', 'place,player,team,game_date,points,rebounds,assists', count(*) FROM top_scoring
UNION ALL
SELECT 'team_summary', 'team_id,team,average_points,average_rebounds,average_assists,field_goal_pct', count(*)
FROM team_summary
UNION ALL
SELECT 'injury_report', 'player,team,report_date,status,description,expected_return', count(*) FROM injury_report
UNION ALL
SELECT 'game_results', 'game_date,away_team,away_score,home_team,home_score,winner', count(*) FROM game_results
UNION ALL
SELECT 'advanced_leaders',
       'place,player,team,usage_rate,true_shooting_pct,player_efficiency_rating,offensive_rating,defensive_rating',
       count(*)
FROM advanced_leaders
UNION ALL
SELECT 'stat_summary', 'statistic,minutes_played,points,rebounds,assists,turnovers', count(*) FROM stat_summary
UNION ALL
SELECT 'player_consistency', 'player,games,average_points,points_standard_deviation,average_rebounds,average_assists',
       count(*)
FROM player_consistency
UNION ALL
SELECT 'stat_correlations', 'measure,minutes_played,points,rebounds,assists,turnovers', count(*) FROM stat_correlations
