-- The grid version in force at the last close.
SELECT status, channel, purpose, product, rate_itm_bucket, pt_forecast AS unclipped, eff_duration,
    least(greatest(pt_forecast, 0.05), 0.99) AS rate
FROM pt_grids
WHERE status <> 'funded' AND as_of_date = (SELECT max(as_of_date) FROM pt_grids WHERE as_of_date <= DATE '2026-06-30')
