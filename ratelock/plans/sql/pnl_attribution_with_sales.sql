-- uses: pnl_lock_bridge, closed_book, lock_state_by_day
WITH exits AS (
    SELECT b.*, b.bucket IN ('fallout', 'funded_out') AS leaves, leaves AND next_day.status_asof = 'sold' AS is_sale
    FROM pnl_lock_bridge b
    ASOF LEFT JOIN closed_book before ON before.lock_id = b.lock_id AND before.as_of_date < b.as_of_date
    LEFT JOIN lock_state_by_day next_day ON next_day.lock_id = b.lock_id AND next_day.as_of_date = before.as_of_date + 1
)
SELECT as_of_date, channel, sum(econ_0) AS econ_sod, sum(econ_1) AS econ_eod, sum(d_econ) AS d_econ,
    sum(if(is_sale, d_econ, 0)) AS pnl_sale, sum(if(leaves AND NOT is_sale, d_econ, 0)) AS pnl_fallout,
    sum(if(leaves, 0, COLUMNS('^pnl_(?:new|fund|market|pt|renego|upb|residual)')))
FROM exits
GROUP BY ALL
