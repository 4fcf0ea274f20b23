-- uses: position_by_coupon
SELECT *,
    tba_short_upb / nullif(hedgeable_upb, 0) AS pt_coverage,
    hedge_dv01_usd / nullif(book_dv01_usd, 0) AS duration_coverage,
    1 - duration_coverage AS net_dv01_pct
FROM (
    SELECT as_of_date,
        sum(COLUMNS(* EXCLUDE (as_of_date, coupon_bucket, expected_lock_margin_usd, wavg_locked_margin_pts)))
    FROM position_by_coupon
    GROUP BY ALL
)
