-- The players of known teams, with display name and team.
SELECT p.*, first_name || ' ' || last_name AS player, abbreviation AS team, conference, division
FROM players p
JOIN teams USING (team_id)
