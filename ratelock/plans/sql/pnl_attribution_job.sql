-- uses: daily_waterfall, pnl_hedge_daily
SELECT * EXCLUDE (prev_date), d_econ + coalesce(hedge_pnl_total, 0) AS net_desk_pnl,
    hedge_pnl_total / nullif(-pnl_market - pnl_pt_revision, 0) AS hedge_offset_ratio
FROM daily_waterfall LEFT JOIN pnl_hedge_daily USING (as_of_date)
