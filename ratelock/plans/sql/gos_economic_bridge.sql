-- uses: sold_loans
SELECT date_trunc('month', sale_date)::DATE AS sale_month, channel, count(*) AS n_loans,
    sum(COLUMNS(['sold_upb', 'gos_usd'])), sum(carry_usd) AS carry_added_back_usd,
    coalesce(sum(round(sold_upb * msr_fv_pts * 0.01, 2)) FILTER (servicing_retained), 0) AS servicing_usd,
    sum(gos_usd + carry_usd) + servicing_usd AS economic_gos_usd,
    10000 * economic_gos_usd / nullif(sum(sold_upb), 0) AS economic_gos_bps
FROM sold_loans
WHERE gos_usd IS NOT NULL
GROUP BY sale_month, channel
