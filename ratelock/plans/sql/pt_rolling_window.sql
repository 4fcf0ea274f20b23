-- uses: history_days, resolved_by_fit_date
SELECT window_days, d.as_of_date, channel, count(*) AS n_locks, coalesce(sum(original_upb), 0) AS locked_upb,
    avg(funded_ind) AS pt_uncond, coalesce(sum(original_upb * funded_ind), 0) / nullif(locked_upb, 0) AS pt_vol,
    avg(price_move_pts) AS avg_price_move,
    if(var_pop(price_move_pts) < 1e-8, 0,
        (avg(price_move_pts * funded_ind) - avg_price_move * pt_uncond) / var_pop(price_move_pts)) AS pt_beta_per_point
FROM history_days d
CROSS JOIN (VALUES (30), (90), (365)) AS windows(window_days)
JOIN resolved_by_fit_date r ON d.as_of_date - r.resolve_ts::DATE BETWEEN 0 AND window_days - 1
WHERE r.as_of_date = DATE '2026-06-30'
GROUP BY window_days, d.as_of_date, channel
