-- uses: position_by_coupon
SELECT coupon_bucket, locked_ptwlv, hfs_upb, tba_short_upb, book_dv01_usd, hedge_dv01_usd,
    tba_short_upb / nullif(hedgeable_upb, 0) AS pt_coverage,
    1 - hedge_dv01_usd / nullif(book_dv01_usd, 0) AS net_dv01_pct,
    (row_number() OVER (ORDER BY -abs(net_dv01_pct), coupon_bucket))::INT AS mismatch_rank
FROM position_by_coupon
WHERE as_of_date = DATE '2026-06-30'
