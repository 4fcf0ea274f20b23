SELECT landed_ts, file_name, line_no, pull ->> 'series_id' AS series_id, pull
FROM (SELECT DISTINCT *, try_cast(line_text AS JSON) AS pull FROM landed_files WHERE feed = 'macro')
WHERE json_type(pull, '$.series_id') = 'VARCHAR' AND json_type(pull, '$.observations') = 'ARRAY'
