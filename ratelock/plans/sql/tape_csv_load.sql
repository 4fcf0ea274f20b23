-- uses: landed_records
SELECT DISTINCT ON (application_id)
    f[1] AS application_id, f[2] AS lock_id, try_cast(f[3] AS DATE) AS lock_date, lower(f[4]) AS status,
    f[5] AS channel, f[6] AS product, f[7] AS purpose, f[8] AS coupon_bucket, try_cast(f[9] AS DECIMAL(18, 2)) AS upb,
    try_cast(f[10] AS DECIMAL(12, 6)) AS lock_net_price, try_cast(f[11] AS DECIMAL(12, 6)) AS borrower_buy_price,
    try_cast(f[12] AS DECIMAL(12, 6)) AS net_price_current, try_cast(f[13] AS DECIMAL(8, 6)) AS pt_forecast,
    f[14] AS remark, file_name, line_no
FROM landed_records
WHERE feed = 'lock_tape' AND len(f) = 14 AND f[1] IS NOT NULL AND lock_date::VARCHAR IS NOT DISTINCT FROM f[3]
    AND list_bool_and(list_transform(
        [upb, lock_net_price, borrower_buy_price, net_price_current, pt_forecast],
        lambda number, i: f[8 + i] IS NULL
            OR (regexp_full_match(f[8 + i], '[-+]?[0-9.]+') AND number = try_cast(f[8 + i] AS DECIMAL(38, 20))) IS TRUE
    ))
ORDER BY application_id, landed_ts DESC, file_name DESC, line_no DESC
