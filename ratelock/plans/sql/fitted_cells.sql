-- uses: fitted_grids
SELECT as_of_date AS fit_date, status, channel, purpose, product, rate_itm_bucket,
    least(greatest(round(pt_forecast::DECIMAL(18, 14), 6), 0.05), 0.99) AS rate
FROM fitted_grids
WHERE NOT without_saves AND pt_forecast IS NOT NULL
