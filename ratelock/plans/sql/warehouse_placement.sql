-- uses: line_room_by_print, closings_by_print
-- Every lock of a print has two turns, one on its own line and one on any. A step carries the rooms, cheapest first.
WITH RECURSIVE turns AS (
    SELECT *, row_number() OVER (PARTITION BY print_ts ORDER BY anywhere, expected_fund_ts, lock_id) AS turn
    FROM closings_by_print, (VALUES (false), (true)) AS passes(anywhere)
), steps(print_ts, turn, lock_id, chosen, lines, placed) AS (
    SELECT print_ts, 0::BIGINT, NULL::VARCHAR, NULL::VARCHAR,
        list({code: facility_code, room: room::DECIMAL(24, 2)} ORDER BY spread_bps NULLS LAST, facility_code),
        []::VARCHAR[]
    FROM line_room_by_print
    GROUP BY print_ts
    UNION ALL
    SELECT print_ts, turn, lock_id, chosen,
        [{code: l.code, room: (l.room - if(l.code = chosen, need, 0))::DECIMAL(24, 2)} FOR l IN lines],
        if(chosen IS NULL, placed, list_append(placed, lock_id))
    FROM (
        SELECT t.*, s.lines, s.placed, [
            l.code FOR l IN s.lines
            IF l.room >= t.need AND (t.anywhere OR l.code = t.facility_code) AND NOT list_contains(s.placed, t.lock_id)
        ][1] AS chosen
        FROM steps s JOIN turns t ON t.print_ts = s.print_ts AND t.turn = s.turn + 1
    )
)
SELECT print_ts, lock_id, facility_code AS from_facility, max(chosen) AS to_facility,
    CASE WHEN to_facility IS NULL THEN 'unplaced' WHEN to_facility = facility_code THEN 'kept' ELSE 'moved' END
        AS outcome,
    need AS need_usd
FROM closings_by_print JOIN steps USING (print_ts, lock_id)
GROUP BY print_ts, lock_id, facility_code, need
