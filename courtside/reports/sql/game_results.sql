SELECT game_date, visitor.abbreviation AS away_team, away_score, host.abbreviation AS home_team, home_score,
       if(home_score > away_score, home_team, away_team) AS winner
FROM games
JOIN teams host ON host.team_id = home_team_id
JOIN teams visitor ON visitor.team_id = away_team_id
