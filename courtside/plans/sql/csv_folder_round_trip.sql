SELECT * REPLACE (nullif(status, '') AS status, nullif(description, '') AS description) FROM injuries
