-- uses: history_days, closed_book, daily_position
WITH counted AS (
    SELECT as_of_date, count(lock_id) AS n_rows, count(*) FILTER (current_upb <= 0) AS n_bad_upb,
        count(*) FILTER (pt_forecast < 0.05 OR pt_forecast > 1) AS n_bad_pt,
        avg((pt_source = 'default')::INT) AS default_share
    FROM history_days LEFT JOIN closed_book USING (as_of_date)
    GROUP BY ALL
), figures AS (
    SELECT c.as_of_date,
        unnest(['gate_row_count', 'gate_upb', 'gate_pt_range', 'gate_default_share', 'gate_ptwlv_shock',
            'gate_coverage'])
            AS gate,
        unnest([n_rows, n_bad_upb, n_bad_pt, default_share,
            abs(today.locked_ptwlv / nullif(yesterday.locked_ptwlv, 0) - 1), today.pt_coverage]) AS observed
    FROM counted c
    LEFT JOIN daily_position today ON today.as_of_date = c.as_of_date
    LEFT JOIN daily_position yesterday ON yesterday.as_of_date = c.as_of_date - 1
)
SELECT *, CASE
    WHEN gate = 'gate_row_count' AND observed = 0 THEN 'FAIL'
    WHEN gate IN ('gate_upb', 'gate_pt_range') AND observed > 0 THEN 'FAIL'
    WHEN gate = 'gate_default_share' AND observed > 0.2 THEN 'FAIL'
    WHEN gate = 'gate_ptwlv_shock' AND round(observed, 12) > 0.35 THEN 'FAIL'
    WHEN gate = 'gate_coverage' AND round(observed, 12) NOT BETWEEN 0.7 AND 1.2 THEN 'WARN'
    ELSE 'PASS' END AS status
FROM figures
