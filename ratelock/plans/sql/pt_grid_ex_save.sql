-- uses: fitted_grids
SELECT level_name, status, channel, purpose, product, rate_itm_bucket, n_locks, max(n_saves) AS n_saves,
    max(pt_forecast) FILTER (NOT without_saves) AS pt_forecast,
    max(pt_forecast) FILTER (without_saves) AS pt_forecast_ex_save
FROM fitted_grids
WHERE as_of_date = DATE '2026-06-30'
GROUP BY ALL
