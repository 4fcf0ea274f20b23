-- uses: landed_records, tape_csv_load
WITH events AS (
    SELECT DISTINCT ON (event_id) f[1] AS event_id, f[2] AS chain_id, try_cast(f[3] AS TIMESTAMP) AS event_ts,
        f[4] AS event_type, try_cast(f[5] AS DECIMAL(18, 2)) AS upb, try_cast(f[6] AS DECIMAL(12, 6)) AS margin_give_pts
    FROM landed_records
    WHERE feed = 'tape_events' AND len(f) = 6 AND f[1] IS NOT NULL AND strftime(event_ts, '%Y-%m-%d %H:%M:%S') = f[3]
        AND list_bool_and(list_transform([upb, margin_give_pts], lambda number, i: f[4 + i] IS NULL
            OR (regexp_full_match(f[4 + i], '[-+]?[0-9.]+') AND number = try_cast(f[4 + i] AS DECIMAL(38, 20))) IS TRUE
        ))
    ORDER BY event_id, landed_ts DESC, file_name DESC, line_no DESC
)
SELECT DISTINCT ON (e.event_id) e.*, t.application_id, t.lock_date, t.channel
FROM events e LEFT JOIN tape_csv_load t ON t.lock_id = e.chain_id
ORDER BY e.event_id, t.application_id
