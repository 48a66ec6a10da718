SELECT delivery_id, record_no, id AS injury_id, field['player_id']::BIGINT AS player_id,
       field['report_date']::DATE AS report_date, field['status'] AS status, field['description'] AS description,
       field['expected_return_date']::DATE AS expected_return_date
FROM delivered_rows
WHERE table_name = 'injuries'
