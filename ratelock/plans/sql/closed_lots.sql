SELECT pairoff_ts, notional,
    round(notional::DECIMAL(24, 2) * (price_pts - pairoff_price_pts) * if(side = 'SELL', 0.01, -0.01), 2) AS cash
FROM hedge_trades
WHERE pairoff_ts IS NOT NULL
