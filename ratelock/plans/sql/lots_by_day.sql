-- uses: history_days
WITH trades AS MATERIALIZED (
    SELECT *, trade_ts::DATE AS opened, coalesce(pairoff_ts::DATE, DATE '9999-01-01') AS closed FROM hedge_trades
)
SELECT l.*, m.tba_price_pts AS mark_price_pts, m.tba_eff_duration
FROM (
    SELECT as_of_date, trade_id, coupon_bucket, side, price_pts,
        (notional * if(side = 'SELL', 1, -1))::DECIMAL(24, 2) AS short_upb
    FROM trades JOIN history_days ON opened <= as_of_date AND closed > as_of_date
) l
LEFT JOIN (
    SELECT as_of_date, coupon_bucket, max(mark_ts) AS mark_ts
    FROM (SELECT *, mark_ts::DATE AS quoted FROM tba_marks) JOIN history_days ON quoted <= as_of_date
    GROUP BY ALL
) USING (as_of_date, coupon_bucket)
LEFT JOIN (SELECT DISTINCT * FROM tba_marks) m USING (coupon_bucket, mark_ts)
