-- uses: pnl_attribution_job, reporting_periods
SELECT grain, period_start, first(econ_sod ORDER BY as_of_date) AS econ_sod,
    last(econ_eod ORDER BY as_of_date) AS econ_eod,
    sum(COLUMNS('^(d_econ|pnl_|net_desk_pnl)')), coalesce(sum(hedge_pnl_total), 0) AS hedge_pnl,
    -hedge_pnl / nullif(sum(pnl_market) + sum(pnl_pt_revision), 0) AS hedge_offset_ratio
FROM pnl_attribution_job JOIN reporting_periods USING (as_of_date)
WHERE grain IN ('day', 'month', 'all')
GROUP BY grain, period_start
