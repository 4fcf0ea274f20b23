-- uses: sold_loans
WITH loans AS (
    SELECT date_trunc('month', sale_date)::DATE AS sale_month, date_trunc('month', lock_date)::DATE AS lock_month,
        channel, product, purpose, funded_upb, gos_usd,
        locked_margin_pts::DOUBLE * 100 AS locked_margin_bps, slippage_pts * 100 AS slippage_bps,
        10000 * pairoff_pnl_usd / nullif(sold_upb, 0) AS hedge_bps,
            10000 * carry_usd / nullif(sold_upb, 0) AS carry_bps,
        srp_pts::DOUBLE * 100 AS srp_bps
    FROM sold_loans
)
SELECT
    concat_ws(',', if(grouping(sale_month) = 0, 'sale_month', NULL), if(grouping(lock_month) = 0, 'lock_month', NULL),
        if(grouping(channel) = 0, 'channel', NULL), if(grouping(product) = 0, 'product', NULL),
        if(grouping(purpose) = 0, 'purpose', NULL)) AS grouped_by,
    sale_month, lock_month, channel, product, purpose,
    coalesce(sum(funded_upb), 0) AS sold_upb, coalesce(sum(gos_usd), 0) AS gos_usd,
    10000 * coalesce(sum(gos_usd), 0) / nullif(sum(funded_upb), 0) AS gos_bps,
    coalesce(sum(funded_upb * COLUMNS('_bps$')), 0) / nullif(sum(funded_upb), 0)
FROM loans
GROUP BY CUBE (sale_month, lock_month, channel, product, purpose)
HAVING count(*) > 0
