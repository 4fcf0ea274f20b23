-- uses: daily_waterfall
SELECT *, abs(pnl_residual / nullif(d_econ, 0)) AS residual_share FROM daily_waterfall
    WHERE as_of_date >= DATE '2026-06-21'
