-- uses: keyed_locks
SELECT DISTINCT q.*, quote_ts::DATE AS quote_date,
    (SELECT dim_key FROM dimension_keys WHERE dimension = 'route' AND code = route_code) AS route_key,
    channel_key, product_key, coupon_bucket_key
FROM best_ex_quotes q LEFT JOIN funded_loans USING (loan_id) LEFT JOIN keyed_locks USING (lock_id)
