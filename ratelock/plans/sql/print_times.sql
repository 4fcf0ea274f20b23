SELECT print_ts, lag(print_ts) OVER (ORDER BY print_ts) AS previous_ts, min(print_ts) OVER () AS sod_ts
FROM (
    SELECT TIMESTAMPTZ '2026-07-01 00:00:00Z' AS print_ts
    UNION ALL
    FROM generate_series(TIMESTAMPTZ '2026-07-01 13:00:00Z', TIMESTAMPTZ '2026-07-01 21:00:00Z', INTERVAL 15 MINUTE)
)
