-- uses: print_times
SELECT DISTINCT ON (print_ts, coupon_bucket) print_times.*, coupon_bucket, tba_price_pts, tba_eff_duration
FROM print_times JOIN tba_marks ON mark_ts <= print_ts
ORDER BY print_ts, coupon_bucket, mark_ts DESC
