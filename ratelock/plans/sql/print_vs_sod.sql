-- uses: intraday_print_job, position_by_coupon
SELECT DISTINCT ON (p.coupon_bucket) p.coupon_bucket, p.print_ts, p.locked_ptwlv AS ptwlv_now,
    c.locked_ptwlv AS ptwlv_sod,
    ptwlv_now - ptwlv_sod AS d_ptwlv, p.pt_coverage AS pt_coverage_now,
    c.tba_short_upb / nullif(c.hedgeable_upb, 0) AS pt_coverage_sod
FROM intraday_print_job p
LEFT JOIN position_by_coupon c ON c.as_of_date = DATE '2026-06-30' AND c.coupon_bucket IS NOT DISTINCT
    FROM p.coupon_bucket
ORDER BY p.coupon_bucket, p.print_ts DESC
