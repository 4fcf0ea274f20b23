-- uses: attribution_window, daily_position
SELECT as_of_date, d_econ, hedge_mtm_usd - lag(hedge_mtm_usd) OVER (ORDER BY as_of_date) AS d_hedge_mark,
    d_hedge_mark / nullif(-pnl_market - pnl_pt_revision, 0) AS offset_ratio
FROM attribution_window JOIN daily_position USING (as_of_date)
