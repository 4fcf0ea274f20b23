-- uses: sold_loans
SELECT date_trunc('month', sale_date)::DATE AS sale_month, channel, count(*) AS n_loans,
    coalesce(sum(COLUMNS(['sold_upb', 'gos_usd'])), 0),
    10000 * coalesce(sum(gos_usd), 0) / nullif(sum(sold_upb), 0) AS gos_bps,
    coalesce(sum(sold_upb * locked_margin_pts), 0) / nullif(sum(sold_upb), 0) AS wavg_locked_margin_pts,
    coalesce(sum(sold_upb * slippage_pts), 0) / nullif(sum(sold_upb), 0) AS wavg_slippage_pts
FROM sold_loans
WHERE sale_date >= DATE '2026-01-01'
GROUP BY ALL
