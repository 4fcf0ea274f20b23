-- uses: marks_by_print, locks_by_print
SELECT m.print_ts, m.coupon_bucket, m.tba_price_pts - sod.tba_price_pts AS move_pts, sign(move_pts) * 0.125 AS roll_pts,
    count(l.lock_id) AS n_locks, coalesce(sum(l.current_upb), 0) AS exposed_upb,
    coalesce(sum(l.expected_lock_margin_usd), 0) AS margin_at_risk_usd
FROM marks_by_print m
JOIN marks_by_print sod ON sod.print_ts = m.sod_ts AND sod.coupon_bucket = m.coupon_bucket
LEFT JOIN locks_by_print l ON l.print_ts = m.print_ts AND l.hedge_coupon = m.coupon_bucket
    AND l.in_book AND NOT l.is_funded AND l.rate_itm_bucket IN ('atm', 'otm', 'otm_deep')
WHERE abs(move_pts) >= 0.125
GROUP BY ALL
