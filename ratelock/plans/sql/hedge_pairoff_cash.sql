-- uses: closed_lots
SELECT pairoff_ts::DATE AS pairoff_date, count(*) AS n_lots, count(*) - count(cash) AS n_unpriced,
    sum(notional) AS notional_closed, coalesce(sum(cash), 0) AS realized_pairoff_usd
FROM closed_lots
GROUP BY ALL
