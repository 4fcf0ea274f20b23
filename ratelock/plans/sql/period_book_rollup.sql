-- uses: closed_book, pnl_lock_bridge, reporting_periods
WITH dated AS (
    SELECT p.grain, p.period_start, b.*, s.is_funded, s.current_upb, s.pt_weighted_upb,
        max(as_of_date) OVER (PARTITION BY grain, period_start) AS last_date
    FROM pnl_lock_bridge b
    LEFT JOIN closed_book s USING (as_of_date, lock_id)
    JOIN reporting_periods p USING (as_of_date)
    WHERE grain IN ('week', 'month', 'quarter')
)
SELECT grain, period_start, channel, last_date,
    coalesce(sum(current_upb) FILTER (as_of_date = last_date AND NOT is_funded), 0) AS locked_upb,
    coalesce(sum(pt_weighted_upb) FILTER (as_of_date = last_date AND NOT is_funded), 0) AS ptwlv,
    coalesce(sum(current_upb) FILTER (as_of_date = last_date AND is_funded), 0) AS hfs_upb,
    coalesce(sum(econ_1) FILTER (as_of_date = last_date), 0) AS econ_usd,
    sum(COLUMNS(['d_econ', 'pnl_new_locks', 'pnl_fallout', 'pnl_market'])), ptwlv / nullif(locked_upb, 0) AS avg_pt
FROM dated
GROUP BY grain, period_start, channel, last_date
