-- uses: resolved_by_fit_date, soft_fallout
SELECT *, funded_ind = 1 AND lock_id IN (
    SELECT lock_id FROM soft_fallout WHERE soft_fallout_econ_ind AND event_ts::DATE <= DATE '2026-06-30'
) AS is_save
FROM resolved_by_fit_date
WHERE as_of_date = DATE '2026-06-30'
