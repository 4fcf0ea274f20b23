-- uses: pt_resolved_locks, fitted_cells
WITH scored AS (
    SELECT t.fit_date, funded_ind, coalesce(leaf.rate, parent.rate, 0.75) AS forecast,
        CASE WHEN leaf.rate IS NOT NULL THEN 'leaf' WHEN parent.rate IS NOT NULL THEN 'parent' ELSE 'default' END
            AS pt_source
    FROM (SELECT *, last_open_status AS status,
        date_trunc('month', lock_date)::DATE - 1 AS fit_date FROM pt_resolved_locks) t
    LEFT JOIN fitted_cells leaf USING (fit_date, status, channel, purpose, product, rate_itm_bucket)
    LEFT JOIN (FROM fitted_cells WHERE rate_itm_bucket IS NULL) parent
        USING (fit_date, status, channel, purpose, product)
    WHERE t.fit_date BETWEEN DATE '2025-06-30' AND DATE '2026-05-31'
)
SELECT fit_date, pt_source, count(*) AS n_locks, avg(funded_ind) AS pt_realized, avg(forecast) AS pt_expected,
    avg(pow(funded_ind - forecast, 2)) AS brier, avg(pow(funded_ind - 0.75, 2)) AS brier_default
FROM scored
GROUP BY ALL
