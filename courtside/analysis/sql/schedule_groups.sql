WITH RECURSIVE members AS (
    SELECT team_id FROM teams WHERE coalesce(division <> 'Guests', true)
),
links AS (
    SELECT DISTINCT season, unnest([home_team_id, away_team_id]) AS team_id,
           unnest([away_team_id, home_team_id]) AS other
    FROM games
    WHERE season IS NOT NULL AND home_team_id <> away_team_id
      AND home_team_id IN (FROM members) AND away_team_id IN (FROM members)
),
reachable AS (
    SELECT * FROM links
    UNION
    SELECT r.season, r.team_id, l.other FROM reachable r JOIN links l ON l.season = r.season AND l.team_id = r.other
)
SELECT season, team_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY ALL
