WITH alignment AS (
    SELECT * FROM teams QUALIFY team_id = min(team_id) OVER (PARTITION BY abbreviation)
)
SELECT d.id AS team_id, d.abbreviation, d.full_name AS team_name,
       if(a.team_id IS NULL, 'Unknown', a.conference) AS conference,
       if(a.team_id IS NULL, 'Unknown', a.division) AS division
FROM team_directory d
LEFT JOIN alignment a ON a.abbreviation = d.abbreviation
