-- uses: print_times, marks_by_print
SELECT print_ts, trade_id, coupon_bucket, side, price_pts, tba_price_pts AS mark_price_pts,
    (notional * if(side = 'SELL', 1, -1))::DECIMAL(24, 2) AS short_upb,
    round(short_upb * (price_pts - tba_price_pts) * 0.01, 2) AS mtm_usd,
    round(short_upb * tba_eff_duration * 0.0001, 2) AS dv01_usd
FROM print_times
JOIN hedge_trades ON trade_ts <= print_ts AND coalesce(pairoff_ts, 'infinity') > print_ts
LEFT JOIN marks_by_print USING (print_ts, coupon_bucket)
