-- uses: dimension_keys
SELECT lock_id, lock_ts::DATE AS lock_date, lock_net_price, borrower_buy_price,
    (SELECT dim_key FROM dimension_keys WHERE dimension = 'channel' AND code = channel) AS channel_key,
    (SELECT dim_key FROM dimension_keys WHERE dimension = 'product' AND code = product) AS product_key,
    (SELECT dim_key FROM dimension_keys WHERE dimension = 'purpose' AND code = purpose) AS purpose_key,
    (SELECT dim_key FROM dimension_keys WHERE dimension = 'coupon_bucket' AND code = coupon_bucket) AS coupon_bucket_key
FROM rate_locks
