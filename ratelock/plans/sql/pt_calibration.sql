-- uses: pt_resolved_locks, last_night_cells
SELECT date_trunc('month', lock_date)::DATE AS lock_month, r.channel, count(*) AS n_locks,
    count(*) - count(coalesce(leaf.rate, parent.rate)) AS n_default,
    coalesce(sum(original_upb), 0) AS locked_upb, coalesce(sum(original_upb * funded_ind), 0) AS funded_upb,
    round(coalesce(sum(original_upb::DECIMAL(24, 2) * coalesce(leaf.rate, parent.rate, 0.75)), 0), 2) AS expected_upb,
    funded_upb / nullif(locked_upb, 0) AS pt_realized, expected_upb / nullif(locked_upb, 0) AS pt_expected,
    pt_realized - pt_expected AS pt_gap
FROM (SELECT *, last_open_status AS status FROM pt_resolved_locks) r
LEFT JOIN last_night_cells leaf USING (status, channel, purpose, product, rate_itm_bucket)
LEFT JOIN (FROM last_night_cells WHERE rate_itm_bucket IS NULL) parent USING (status, channel, purpose, product)
GROUP BY lock_month, r.channel
