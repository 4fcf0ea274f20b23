-- uses: lock_event_load
SELECT event_id, lock_id, event_type, event_ts, margin_give_pts, renego_cost_usd, extension_giveaway_usd,
    (margin_give_pts < 0 OR note_rate_after < note_rate_before OR extension_giveaway_usd > 0) IS TRUE
        AS soft_fallout_ind,
    (margin_give_pts <= -0.25) IS TRUE AS soft_fallout_econ_ind,
    count(*) FILTER (soft_fallout_ind) OVER (PARTITION BY lock_id ORDER BY event_ts, event_id) AS n_concessions
FROM lock_event_load
WHERE event_type IN ('renegotiate', 'relock', 'extend')
