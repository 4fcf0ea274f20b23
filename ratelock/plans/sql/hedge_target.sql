-- uses: position_by_coupon
SELECT as_of_date, coupon_bucket, hedgeable_upb, tba_short_upb,
    hedgeable_upb AS target_short_upb, hedgeable_upb - tba_short_upb AS gap_upb
FROM position_by_coupon
