WITH days AS (
    SELECT unnest(generate_series(
        min(least(lock_ts, expire_ts))::DATE, max(greatest(lock_ts, expire_ts))::DATE, INTERVAL 1 DAY
    ))::DATE AS d
    FROM rate_locks
)
SELECT d AS calendar_date, strftime(d, '%Y%m%d')::INT AS date_key, year(d)::INT AS calendar_year,
    quarter(d)::INT AS calendar_quarter, month(d)::INT AS calendar_month, isodow(d)::INT AS day_of_week,
    date_trunc('month', d)::DATE AS month_start, date_trunc('week', d)::DATE AS week_start,
    isodow(d) <= 5 AND d::VARCHAR NOT IN (
        '2025-05-26', '2025-07-04', '2025-09-01', '2025-11-27', '2025-12-25', '2026-01-01', '2026-05-25'
    ) AS is_business_day,
    if(is_business_day, row_number() OVER (PARTITION BY is_business_day ORDER BY d), NULL)::INT AS biz_day_seq,
    day(d + 1) = 1 AS is_month_end
FROM days
