-- uses: locks_by_print, lots_by_print
WITH holdings AS (
    SELECT print_ts, hedge_coupon AS coupon_bucket, econ_usd, book_mtm_usd, book_dv01_usd,
        if(is_funded, 0, current_upb) AS locked_upb_gross, if(is_funded, 0, pt_weighted_upb) AS locked_ptwlv,
        if(is_funded, current_upb, 0) AS hfs_upb, pt_weighted_upb AS hedgeable_upb, book_mtm_usd AS net_mtm_usd
    FROM locks_by_print
    WHERE in_book AND isfinite(print_ts)
    UNION ALL BY NAME
    SELECT print_ts, coupon_bucket, short_upb AS tba_short_upb, mtm_usd AS hedge_mtm_usd,
        dv01_usd AS hedge_dv01_usd, mtm_usd AS net_mtm_usd
    FROM lots_by_print
)
SELECT print_ts, coupon_bucket, coalesce(sum(COLUMNS(* EXCLUDE (print_ts, coupon_bucket))), 0),
    coalesce(sum(tba_short_upb), 0) / nullif(sum(hedgeable_upb), 0) AS pt_coverage
FROM holdings
GROUP BY ALL
