SELECT table_name, 'submitted_' || table_name AS cache_key, auto_increment - id_offset AS submitted
FROM table_sequences JOIN ${score_tables} USING (table_name)
WHERE table_schema = 'game'
