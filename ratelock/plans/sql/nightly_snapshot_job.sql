-- uses: closed_book, fitted_cells, hedge_lot_snapshot
WITH tonight AS (
    SELECT * RENAME (status AS status_asof) FROM fitted_cells WHERE fit_date = DATE '2026-06-30'
), stored AS (
    SELECT b.*, as_of_date >= DATE '2026-06-25' AND NOT is_funded AS is_rescored,
        if(is_rescored, current_upb::DECIMAL(24, 2) * coalesce(leaf.rate, parent.rate, 0.75), weight) AS w,
        if(is_rescored, 5.2, loan_eff_duration) AS duration,
        is_rescored AND coalesce(leaf.rate, parent.rate) IS NULL AS on_default
    FROM closed_book b
    LEFT JOIN tonight leaf USING (status_asof, channel, purpose, product, rate_itm_bucket)
    LEFT JOIN (FROM tonight WHERE rate_itm_bucket IS NULL) parent USING (status_asof, channel, purpose, product)
), summed AS (
    SELECT as_of_date, coalesce(sum(COLUMNS(* EXCLUDE (as_of_date))), 0)
    FROM (
        SELECT as_of_date, 1 AS n_locks, on_default::INT AS n_default, (current_upb <= 0)::INT AS n_bad_upb,
            if(is_funded, 0, current_upb) AS locked_upb_gross, if(is_funded, 0, round(w, 2)) AS locked_ptwlv,
            if(is_funded, current_upb, 0) AS hfs_upb, round(w, 2) AS hedgeable_upb,
            round(w * current_margin_pts * 0.01, 2) AS econ_usd, round(w * price_move_pts * 0.01, 2) AS book_mtm_usd,
            round(w * duration * 0.0001, 2) AS book_dv01_usd
        FROM stored
        UNION ALL BY NAME
        SELECT as_of_date, short_upb AS tba_short_upb, mtm_usd AS hedge_mtm_usd, dv01_usd AS hedge_dv01_usd
        FROM hedge_lot_snapshot
    )
    GROUP BY ALL
)
SELECT s.* EXCLUDE (n_default, n_bad_upb) REPLACE (s.n_locks::BIGINT AS n_locks),
    s.as_of_date >= DATE '2026-06-25' AS restated,
    s.book_mtm_usd + s.hedge_mtm_usd AS net_mtm_usd,
    s.tba_short_upb / nullif(s.hedgeable_upb, 0) AS pt_coverage,
    s.hedge_dv01_usd / nullif(s.book_dv01_usd, 0) AS duration_coverage,
    1 - duration_coverage AS net_dv01_pct,
    CASE WHEN s.as_of_date <> DATE '2026-06-30' THEN NULL
        WHEN s.n_locks = 0 OR s.n_bad_upb > 0 OR s.n_default > 0.2 * s.n_locks
            OR abs(s.locked_ptwlv / nullif(yesterday.locked_ptwlv, 0) - 1) > 0.35 THEN 'FAIL'
        WHEN pt_coverage NOT BETWEEN 0.7 AND 1.2 THEN 'WARN' ELSE 'PASS' END AS verdict
FROM summed s LEFT JOIN summed yesterday ON yesterday.as_of_date = s.as_of_date - 1
