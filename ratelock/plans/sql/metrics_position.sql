-- uses: daily_position, reporting_periods
SELECT DISTINCT ON (grain, period_start)
    grain, period_start, as_of_date AS last_date, locked_upb_gross AS locked_upb, locked_ptwlv AS ptwlv,
    hfs_upb, net_mtm_usd, 100 * pt_coverage AS pt_coverage_pct, 100 * duration_coverage AS duration_coverage_pct,
    100 * net_dv01_pct AS net_dv01_pct
FROM daily_position JOIN reporting_periods USING (as_of_date)
WHERE grain IN ('day', 'month', 'all')
ORDER BY grain, period_start, as_of_date DESC
