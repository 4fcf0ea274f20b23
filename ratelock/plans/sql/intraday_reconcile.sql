-- uses: intraday_print_job, valued_book_by_day
WITH signed AS (
    SELECT coupon_bucket,
        econ_usd * CASE strftime(print_ts, '%H:%M') WHEN '00:00' THEN -1 WHEN '21:00' THEN 1 END AS intraday
    FROM intraday_print_job
    UNION ALL BY NAME
    SELECT hedge_coupon AS coupon_bucket, -econ_usd AS daily, econ_usd AS opening
    FROM valued_book_by_day WHERE as_of_date = DATE '2026-06-30'
    UNION ALL BY NAME
    SELECT hedge_coupon AS coupon_bucket, econ_usd AS daily FROM valued_book_by_day WHERE as_of_date = DATE '2026-07-01'
)
SELECT coupon_bucket, coalesce(sum(intraday), 0) AS intraday_d_econ, coalesce(sum(daily), 0) AS daily_d_econ,
    daily_d_econ - intraday_d_econ AS gap_usd, round(abs(coalesce(sum(opening), 0)) * 0.01, 2) AS tolerance_usd,
    abs(gap_usd) <= tolerance_usd AS reconciled
FROM signed
GROUP BY coupon_bucket
