-- uses: daily_position, hedge_pairoff_cash
SELECT p.as_of_date, earlier.as_of_date AS prev_date, p.hedge_mtm_usd - earlier.hedge_mtm_usd AS d_hedge_mtm,
    coalesce(c.realized_pairoff_usd, 0) AS realized_pairoff_usd,
    d_hedge_mtm + coalesce(c.realized_pairoff_usd, 0) AS hedge_pnl_total
FROM daily_position p
ASOF JOIN daily_position earlier ON earlier.as_of_date < p.as_of_date
LEFT JOIN hedge_pairoff_cash c ON c.pairoff_date = p.as_of_date
