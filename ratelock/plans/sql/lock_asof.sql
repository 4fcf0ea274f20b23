-- uses: lock_state_by_day
SELECT * EXCLUDE (hedge_coupon),
    status_asof = 'funded' AS is_funded,
    status_asof IN ('fallen_out', 'expired', 'withdrawn', 'denied') AS is_fallout,
    is_fallout OR status_asof = 'sold' AS is_terminal
FROM lock_state_by_day
WHERE as_of_date = DATE '2026-06-30'
