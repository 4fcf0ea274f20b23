-- uses: sold_loans
SELECT sale_month, dimension, code, count(*) AS n_loans, count(*) - count(gos_usd) AS n_unknown,
    coalesce(sum(COLUMNS(['sold_upb', 'gos_usd', 'slippage_usd'])), 0),
    10000 * coalesce(sum(gos_usd), 0) / nullif(sum(sold_upb), 0) AS gos_bps,
    10000 * coalesce(sum(slippage_usd), 0) / nullif(sum(sold_upb), 0) AS slippage_bps
FROM (
    SELECT date_trunc('month', sale_date)::DATE AS sale_month, sold_upb, gos_usd, slippage_usd,
        unnest(['investor', 'route', 'facility', 'coupon_bucket']) AS dimension,
        unnest([investor_code, route_code, facility_code, coupon_bucket]) AS code
    FROM sold_loans
)
GROUP BY ALL
