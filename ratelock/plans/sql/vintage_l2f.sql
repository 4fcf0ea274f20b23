-- uses: resolved_by_fit_date
SELECT date_trunc('month', lock_date)::DATE AS lock_month, channel, product, purpose,
    count(*) AS lock_count, sum(funded_ind)::BIGINT AS funded_count,
    coalesce(sum(original_upb), 0) AS locked_upb, coalesce(sum(original_upb * funded_ind), 0) AS funded_upb,
    avg(funded_ind) AS pt_count, funded_upb / nullif(locked_upb, 0) AS pt_vol, 1 - pt_vol AS fallout_rate,
    sum(original_upb::DOUBLE * margin) / nullif(sum(original_upb) FILTER (margin IS NOT NULL), 0)
        AS wavg_locked_margin_pts,
    avg(resolve_ts::DATE - lock_date) FILTER (funded_ind = 1) AS avg_lock_to_fund_days
FROM resolved_by_fit_date
WHERE as_of_date = DATE '2026-06-30'
GROUP BY lock_month, channel, product, purpose
