-- uses: lock_risk_asof
SELECT lock_id, status_asof, rate_itm_bucket, pt_source, price_move_pts, pt_forecast, pt_n, pt_grid_date
FROM lock_risk_asof
