-- uses: latest_advices, hfs_carry
WITH inputs AS (
    SELECT s.* REPLACE (
            s.sold_upb::DECIMAL(24, 2) AS sold_upb, coalesce(srp_pts, 0) AS srp_pts, coalesce(llpa_pts, 0) AS llpa_pts,
            coalesce(gfee_pts, 0) AS gfee_pts, coalesce(file_fee_usd, 0) AS file_fee_usd,
            coalesce(pairoff_pnl_usd, 0) AS pairoff_pnl_usd
        ),
        f.facility_code, l.coupon_bucket, l.planned_lo_comp_pts, l.planned_orig_cost_pts,
        f.funded_upb, l.channel, l.product, l.purpose, l.lock_ts::DATE AS lock_date, l.lock_net_price,
        l.lock_net_price - l.borrower_buy_price AS locked_margin_pts,
        l.borrower_buy_price + coalesce(planned_lo_comp_pts, 0) + coalesce(planned_orig_cost_pts, 0) AS cost,
        (SELECT coalesce(sum(c.carry_usd), 0) FROM hfs_carry c WHERE c.loan_id = s.loan_id) AS carry_usd,
        (SELECT coalesce(sum(c.nim_usd), 0) FROM hfs_carry c WHERE c.loan_id = s.loan_id) AS nim_usd
    FROM latest_advices s
    LEFT JOIN (SELECT DISTINCT * FROM funded_loans) f ON f.loan_id = s.loan_id
    LEFT JOIN rate_locks l ON l.lock_id = f.lock_id
)
SELECT *,
    round(sold_upb * (sale_price_pts + srp_pts - llpa_pts - gfee_pts - cost) * 0.01, 2)
        - file_fee_usd - carry_usd + nim_usd + pairoff_pnl_usd AS gos_usd,
    gos_usd - round(sold_upb * (lock_net_price - cost) * 0.01, 2) AS slippage_usd,
    100 * gos_usd / nullif(sold_upb, 0) AS gos_pts, 100 * slippage_usd / nullif(sold_upb, 0) AS slippage_pts
FROM inputs
