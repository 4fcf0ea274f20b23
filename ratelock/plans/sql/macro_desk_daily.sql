-- uses: macro_load_job
SELECT calendar_date,
    any_value(daily_value) FILTER (series_id = 'DGS10') AS dgs10,
    any_value(daily_value) FILTER (series_id = 'SOFR') AS sofr,
    any_value(daily_value) FILTER (series_id = 'MORTGAGE30US') AS pmms_30,
    pmms_30 - dgs10 AS pmms30_minus_dgs10
FROM macro_load_job
GROUP BY calendar_date
