-- uses: resolved_by_fit_date
SELECT * EXCLUDE (as_of_date, margin, is_recent)
FROM resolved_by_fit_date
WHERE as_of_date = DATE '2026-06-30' AND is_recent
