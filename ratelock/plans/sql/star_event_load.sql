-- uses: lock_event_load, first_deliveries, relock_chains, stream_event_prints, soft_fallout, dimension_keys
SELECT event_id, e.event_ts::DATE AS event_date, e.lock_id, d.loan_id, c.chain_id, e.event_type,
    (SELECT dim_key FROM dimension_keys WHERE dimension = 'channel' AND code = d.channel) AS channel_key,
    (SELECT dim_key FROM dimension_keys WHERE dimension = 'product' AND code = d.product) AS product_key,
    (SELECT dim_key FROM dimension_keys WHERE dimension = 'purpose' AND code = d.purpose) AS purpose_key,
    (SELECT dim_key FROM dimension_keys WHERE dimension = 'coupon_bucket' AND code = d.coupon_bucket)
        AS coupon_bucket_key,
    (SELECT dim_key FROM dimension_keys WHERE dimension = 'status' AND code = e.status_before) AS status_key_before,
    (SELECT dim_key FROM dimension_keys WHERE dimension = 'status' AND code = e.status_after) AS status_key_after,
    d.extension_days, d.fee_policy_usd, d.fee_charged_usd, e.renego_cost_usd, e.extension_giveaway_usd,
    e.margin_give_pts, e.tba_price_at_event, p.late_arrival_ind, s.lock_id IS NOT NULL AS soft_fallout_candidate,
    coalesce(s.soft_fallout_ind, false) AS soft_fallout_ind,
    coalesce(s.soft_fallout_econ_ind, false) AS soft_fallout_econ_ind
FROM lock_event_load e
JOIN first_deliveries d USING (event_id)
JOIN relock_chains c USING (event_id)
JOIN stream_event_prints p USING (event_id)
LEFT JOIN soft_fallout s USING (event_id)
