WITH records AS (
    SELECT season, team_id, abbreviation AS team, conference, division,
           count(*) FILTER (won) AS wins, count(*) FILTER (NOT won) AS losses,
           sum(scored)::BIGINT AS points_for, sum(conceded)::BIGINT AS points_against, wins / count(*) AS win_pct
    FROM team_appearances
    JOIN teams USING (team_id)
    WHERE season IS NOT NULL
    GROUP BY season, team_id, abbreviation, conference, division
)
SELECT *, rank() OVER (PARTITION BY season, conference ORDER BY win_pct DESC) AS conference_rank,
       rank() OVER (PARTITION BY season, conference, division ORDER BY win_pct DESC) AS division_rank
FROM records
