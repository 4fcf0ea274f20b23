-- uses: closed_book
WITH held AS (
    SELECT dense_rank() OVER (ORDER BY as_of_date) AS date_no, as_of_date, lock_id, channel,
        {u: current_upb::DECIMAL(24, 2), p: pt_forecast, x: price, b: borrower_buy_price, econ: econ_usd,
            funded: is_funded} AS h
    FROM closed_book
), pairs AS (
    SELECT date_no, lock_id, channel, any_value(h0) AS h0, any_value(h1) AS h1
    FROM (SELECT *, h AS h1 FROM held UNION ALL BY NAME SELECT * REPLACE (date_no + 1 AS date_no), h AS h0 FROM held)
    GROUP BY ALL
), sorted AS (
    SELECT pairs.*, as_of_date, CASE
        WHEN h0 IS NULL THEN if(h1.funded, 'new_hfs', 'new_lock')
        WHEN h1 IS NULL THEN if(f.lock_id IS NULL, 'fallout', 'funded_out')
        WHEN NOT h1.funded THEN 'lock_continuing'
        ELSE if(h0.funded, 'hfs_continuing', 'funded_stay') END AS bucket
    FROM pairs
    JOIN (SELECT DISTINCT date_no, as_of_date FROM held) USING (date_no)
    LEFT JOIN (SELECT DISTINCT lock_id, fund_ts::DATE AS as_of_date FROM funded_loans) f USING (lock_id, as_of_date)
)
SELECT as_of_date, lock_id, channel, bucket,
    coalesce(h0.econ, 0) AS econ_0, coalesce(h1.econ, 0) AS econ_1, econ_1 - econ_0 AS d_econ,
    if(h0 IS NULL, econ_1, 0) AS pnl_new_locks,
    if(bucket = 'fallout', -econ_0, 0) AS pnl_fallout,
    coalesce(round(h0.u * (1 - h0.p) * (h0.x - h0.b) * if(bucket = 'funded_stay', 0.01, 0), 2), 0)
        AS pnl_fund_pt_stepup,
    coalesce(round(h0.u * h0.p * (h1.x - h0.x) * 0.01, 2), 0) AS pnl_market,
    coalesce(round(h0.u * (h1.p - h0.p) * (h1.x - h1.b) * if(bucket = 'lock_continuing', 0.01, 0), 2), 0)
        AS pnl_pt_revision,
    coalesce(round(h1.u * h1.p * (h0.b - h1.b) * 0.01, 2), 0) AS pnl_renego,
    coalesce(round((h1.u - h0.u) * h1.p * (h1.x - h1.b) * if(bucket = 'funded_stay', 0, 0.01), 2), 0) AS pnl_upb_change,
    d_econ - list_sum([pnl_new_locks, pnl_fallout, pnl_fund_pt_stepup, pnl_market, pnl_pt_revision, pnl_renego,
        pnl_upb_change])
        AS pnl_residual
FROM sorted
