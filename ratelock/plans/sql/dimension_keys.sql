WITH seeds AS (
    SELECT dimension, unnest(codes) AS code, generate_subscripts(codes, 1) AS dim_key FROM (VALUES
        ('channel', ['direct', 'retail', 'wholesale', 'correspondent', 'jv']),
        ('purpose', ['purchase', 'rate_term_refi', 'cashout']),
        ('status', ['locked', 'approved', 'ctc', 'scheduled', 'funded', 'fallen_out', 'expired', 'sold']),
        ('itm_bucket', ['itm_deep', 'itm', 'atm', 'otm', 'otm_deep']),
        ('occupancy', ['primary', 'second', 'investment']),
        ('property_type', ['sfr', 'pud', 'condo', 'coop', '2_4_unit', 'manufactured', 'attached']),
        ('note_structure', ['FIX_30', 'FIX_15', 'ARM_5_6_SOFR', 'ARM_7_6_SOFR', 'FIX_30_IO10', 'FIX_30_BD21',
            'FIX_30_BD10'])
    ) AS lists(dimension, codes)
), seen(dimension, code) AS (
    SELECT 'product', product FROM rate_locks
    UNION SELECT 'coupon_bucket', unnest([coupon_bucket, hedge_coupon_bucket]) FROM rate_locks
    UNION SELECT 'coupon_bucket', coupon_bucket FROM hedge_trades
    UNION SELECT 'investor', investor_code FROM loan_sales
    UNION SELECT 'route', route_code FROM loan_sales
    UNION SELECT 'route', route_code FROM best_ex_quotes
    UNION SELECT 'facility', facility_code FROM warehouse_draws
)
SELECT * FROM seeds
UNION ALL
SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY code) FROM seen WHERE code IS NOT NULL
