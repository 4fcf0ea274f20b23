-- uses: sold_loans
SELECT loan_id, sale_date, channel,
    if(lock_date IS NULL, NULL, round(sold_upb * coalesce(planned_lo_comp_pts, 0) * 0.01, 2)) AS planned_lo_comp_usd,
    if(lock_date IS NULL, NULL, round(sold_upb * coalesce(planned_orig_cost_pts, 0) * 0.01, 2))
        AS planned_orig_cost_usd,
    actual_lo_comp_usd, actual_orig_cost_usd,
    coalesce(planned_lo_comp_usd - actual_lo_comp_usd, 0) AS lo_comp_variance_usd,
    coalesce(planned_orig_cost_usd - actual_orig_cost_usd, 0) AS orig_cost_variance_usd,
    lo_comp_variance_usd + orig_cost_variance_usd AS cost_variance_usd,
    gos_usd + cost_variance_usd AS gos_after_costs_usd, slippage_usd + cost_variance_usd AS slippage_after_costs_usd
FROM sold_loans
LEFT JOIN (
    SELECT loan_id, sum(amount_usd) FILTER (cost_type = 'lo_comp') AS actual_lo_comp_usd,
        sum(amount_usd) FILTER (cost_type IS DISTINCT FROM 'lo_comp') AS actual_orig_cost_usd
    FROM (SELECT DISTINCT * FROM loan_costs)
    GROUP BY loan_id
) USING (loan_id)
