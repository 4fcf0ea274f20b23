-- uses: print_times, first_deliveries, stream_event_prints, warehouse_balance_daily
WITH states AS (
    SELECT DISTINCT ON (t.print_ts, e.lock_id) t.print_ts, e.status, e.facility_code, e.expected_fund_ts, e.upb
    FROM first_deliveries e
    JOIN stream_event_prints logged USING (event_id)
    JOIN print_times t ON logged.print_ts <= t.print_ts
    ORDER BY t.print_ts, e.lock_id, e.event_ts DESC, e.event_id DESC
), due AS (
    SELECT print_ts, facility_code, count(*) AS n, sum(upb) AS upb
    FROM states
    WHERE status IN ('ctc', 'scheduled') AND expected_fund_ts > print_ts
        AND expected_fund_ts <= print_ts + INTERVAL 4 HOUR
    GROUP BY ALL
), lines AS (
    SELECT t.print_ts, b.facility_code, b.available - (
        SELECT coalesce(sum(funded_upb), 0) FROM (SELECT DISTINCT * FROM funded_loans) f
        WHERE f.facility_code = b.facility_code AND fund_ts BETWEEN t.sod_ts AND t.print_ts
    ) AS available_usd
    FROM warehouse_balance_daily b JOIN print_times t ON t.print_ts::DATE = b.as_of_date + 1
    WHERE t.print_ts > t.sod_ts
)
SELECT lines.*, coalesce(due.n, 0) AS n_due, coalesce(due.upb, 0) AS due_upb,
    available_usd - due_upb AS headroom_usd, headroom_usd < 0 AS is_short
FROM lines LEFT JOIN due USING (print_ts, facility_code)
