-- uses: warehouse_balance_daily, facility_dimension_history
SELECT b.* EXCLUDE (as_of_date, n_draws), b.outstanding / nullif(b.committed_capacity, 0) AS utilization,
    f.advance_rate, f.spread_bps
FROM warehouse_balance_daily b
LEFT JOIN (FROM facility_dimension_history WHERE is_current) f USING (facility_code)
WHERE as_of_date = DATE '2026-06-30'
