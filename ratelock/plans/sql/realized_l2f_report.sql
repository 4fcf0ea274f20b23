-- uses: vintage_l2f
SELECT * EXCLUDE (fallout_rate, wavg_locked_margin_pts, avg_lock_to_fund_days),
    CASE WHEN channel IN ('direct', 'retail') THEN 'retail'
        WHEN channel IN ('wholesale', 'correspondent') THEN 'third_party' WHEN channel = 'jv' THEN 'partner' END
            AS channel_group,
    CASE WHEN purpose = 'purchase' THEN 'purchase' WHEN purpose IN ('rate_term_refi', 'cashout') THEN 'refi' END
        AS purpose_group
FROM vintage_l2f
WHERE lock_month >= DATE '2025-07-01'
