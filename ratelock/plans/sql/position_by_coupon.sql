-- uses: closed_book, hedge_lot_snapshot
WITH holdings AS (
    SELECT as_of_date, hedge_coupon AS coupon_bucket, econ_usd, book_mtm_usd, book_dv01_usd, expected_lock_margin_usd,
        if(is_funded, 0, current_upb) AS locked_upb_gross, if(is_funded, 0, pt_weighted_upb) AS locked_ptwlv,
        if(is_funded, current_upb, 0) AS hfs_upb, pt_weighted_upb AS hedgeable_upb, book_mtm_usd AS net_mtm_usd,
        locked_margin_pts AS margin, if(margin IS NULL, NULL, current_upb::DOUBLE) AS margin_weight
    FROM closed_book
    UNION ALL BY NAME
    SELECT as_of_date, coupon_bucket, short_upb AS tba_short_upb, mtm_usd AS hedge_mtm_usd,
        dv01_usd AS hedge_dv01_usd, mtm_usd AS net_mtm_usd
    FROM hedge_lot_snapshot
)
SELECT as_of_date, coupon_bucket,
    coalesce(sum(COLUMNS(* EXCLUDE (as_of_date, coupon_bucket, margin, margin_weight))), 0),
    sum(margin * margin_weight) / nullif(sum(margin_weight), 0) AS wavg_locked_margin_pts
FROM holdings
GROUP BY ALL
