SELECT DISTINCT ON (event_id) * FROM lock_events ORDER BY event_id, ingested_ts
