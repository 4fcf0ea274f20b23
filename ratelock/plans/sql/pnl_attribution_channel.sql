-- uses: pnl_lock_bridge
SELECT as_of_date, channel, sum(econ_0) AS econ_sod, sum(econ_1) AS econ_eod, sum(COLUMNS('^(d_econ|pnl_)'))
FROM pnl_lock_bridge
GROUP BY ALL
