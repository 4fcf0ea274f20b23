-- uses: closed_book, keyed_locks
SELECT as_of_date, lock_id, channel_key, product_key, purpose_key, coupon_bucket_key,
    (SELECT dim_key FROM dimension_keys WHERE dimension = 'coupon_bucket' AND code = hedge_coupon)
        AS hedge_coupon_bucket_key,
    (SELECT dim_key FROM dimension_keys WHERE dimension = 'status' AND code = status_asof) AS status_key,
    (SELECT dim_key FROM dimension_keys WHERE dimension = 'itm_bucket' AND code = rate_itm_bucket) AS itm_bucket_key,
    if(channel_key IS NULL, NULL, channel) AS channel, status_asof, pt_forecast, current_upb, pt_weighted_upb, econ_usd
FROM closed_book JOIN keyed_locks USING (lock_id)
