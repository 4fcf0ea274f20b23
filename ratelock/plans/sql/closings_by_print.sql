-- uses: first_deliveries, stream_event_prints, line_room_by_print
-- The locks that are due on a line at each print: by an event that has arrived, unless a later one has too.
WITH events AS (
    SELECT e.*, logged.print_ts AS known_ts FROM first_deliveries e JOIN stream_event_prints logged USING (event_id)
)
SELECT l.print_ts, e.lock_id, e.facility_code, e.expected_fund_ts, greatest(e.upb, 0) AS need
FROM events e
JOIN line_room_by_print l ON l.facility_code = e.facility_code AND l.print_ts >= e.known_ts
    AND l.print_ts < e.expected_fund_ts AND l.print_ts >= e.expected_fund_ts - INTERVAL 4 HOUR
WHERE e.status IN ('ctc', 'scheduled') AND NOT EXISTS (
    FROM events later
    WHERE later.lock_id = e.lock_id AND later.known_ts <= l.print_ts
        AND (later.event_ts, later.event_id) > (e.event_ts, e.event_id)
)
