WITH periods AS (
    SELECT DISTINCT 'print' AS grain, *,
        time_bucket(INTERVAL 15 MINUTE, mark_ts - INTERVAL 1 MICROSECOND) + INTERVAL 15 MINUTE AS period_ts
    FROM tba_marks
    UNION
    SELECT 'day', *, date_trunc('day', mark_ts) FROM tba_marks
), last_marks AS (
    SELECT grain, coupon_bucket, period_ts, mark_ts, count(*) OVER period AS n_marks, tba_price_pts, tba_eff_duration
    FROM periods
    WINDOW period AS (PARTITION BY grain, coupon_bucket, period_ts)
    QUALIFY mark_ts = max(mark_ts) OVER period
)
SELECT *, tba_price_pts - lag(tba_price_pts) OVER (PARTITION BY grain, coupon_bucket ORDER BY period_ts) AS change_pts
FROM last_marks
