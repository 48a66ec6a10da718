-- Every game that counts, once from each side.
WITH decided AS (
    SELECT * FROM games WHERE home_team_id <> away_team_id AND home_score IS NOT NULL AND away_score IS NOT NULL
)
SELECT game_id, game_date, season, 'home' AS venue, home_team_id AS team_id, away_team_id AS opponent_id,
       home_score AS scored, away_score AS conceded, home_score > away_score AS won
FROM decided
UNION ALL
SELECT game_id, game_date, season, 'away', away_team_id, home_team_id, away_score, home_score, away_score >= home_score
FROM decided
