WITH keyed AS (
    SELECT *, array_to_string(regexp_extract_all(lower(first_name || ' ' || last_name), '[^ \t\r\n]+'), ' ') AS name_key
    FROM players
)
SELECT player_id, name_key, count(*) OVER (PARTITION BY name_key) AS namesakes,
       min(player_id) OVER (PARTITION BY name_key, team_id, height_inches, weight_lbs) AS same_as
FROM keyed
WHERE name_key <> ''
QUALIFY namesakes > 1
