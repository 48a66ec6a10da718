SELECT delivery_id, table_name, record_no, column_name, expected_type, raw_text
FROM delivered_fields
WHERE fitting IS NULL AND raw_text IS NOT NULL
