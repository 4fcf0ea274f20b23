-- uses: closed_book
SELECT lock_id, product, coupon_bucket,
    CASE WHEN cell_duration IS NOT NULL THEN 'grid' WHEN d.duration IS NOT NULL THEN 'product' ELSE 'default' END
        AS duration_source,
    coalesce(cell_duration, d.duration, 5.2) AS eff_duration,
    round(weight * eff_duration * 0.0001, 2) AS dv01_usd,
    dv01_usd - book_dv01_usd AS dv01_change_usd
FROM closed_book
LEFT JOIN (VALUES
    ('CONV_30', 'UMBS_30_5.5', 5.6), ('CONV_30', 'UMBS_30_6.0', 5.1), ('CONV_30', 'UMBS_30_6.5', 4.5),
    ('CONV_15', 'UMBS_15_5.0', 3.9), ('FHA_30', 'GNMA_30_5.5', 5.3)
) AS d(product, coupon_bucket, duration) USING (product, coupon_bucket)
WHERE as_of_date = DATE '2026-06-30'
