-- uses: closed_book
SELECT * EXCLUDE (days_to_expire, hedge_coupon, price, cell_duration, weight)
FROM closed_book
LEFT JOIN (
    SELECT DISTINCT ON (as_of_date, coupon_bucket) mark_ts::DATE AS as_of_date, coupon_bucket, tba_price_pts,
        tba_eff_duration
    FROM tba_marks
    ORDER BY as_of_date, coupon_bucket, mark_ts DESC
) USING (as_of_date, coupon_bucket)
