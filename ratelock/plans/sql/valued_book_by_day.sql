-- uses: lock_state_by_day, moneyness_buckets
WITH book AS (
    SELECT s.*, v.as_of_date AS pt_grid_date,
        status_asof = 'funded' AS is_funded,
        coalesce(net_price_current, lock_net_price) AS price,
        price - lock_net_price AS price_move_pts,
        lock_net_price - borrower_buy_price AS locked_margin_pts,
        price - borrower_buy_price AS current_margin_pts
    FROM (FROM lock_state_by_day WHERE status_asof IN ('locked', 'approved', 'ctc', 'scheduled', 'funded')) s
    ASOF LEFT JOIN (SELECT DISTINCT as_of_date FROM pt_grids) v ON v.as_of_date <= s.as_of_date
), cells AS (
    SELECT * RENAME (as_of_date AS pt_grid_date, status AS status_asof) FROM pt_grids WHERE status <> 'funded'
), scored AS (
    SELECT b.*,
        CASE WHEN is_funded THEN 'funded' WHEN leaf.pt_forecast IS NOT NULL THEN 'leaf'
            WHEN parent.pt_forecast IS NOT NULL THEN 'parent' ELSE 'default' END AS pt_source,
        if(is_funded, 1, least(greatest(coalesce(leaf.pt_forecast, parent.pt_forecast, 0.75), 0.05), 0.99))::DECIMAL(8,
            6)
            AS pt_forecast,
        coalesce(if(pt_source = 'leaf', leaf.n_locks, parent.n_locks), 0) AS pt_n,
        if(pt_source = 'leaf', leaf.eff_duration, parent.eff_duration) AS cell_duration
    FROM (
        SELECT book.*, m.rate_itm_bucket FROM book
        JOIN moneyness_buckets m ON coalesce(price_move_pts, 1) > m.low AND coalesce(price_move_pts, 1) <= m.high
    ) b
    LEFT JOIN cells leaf USING (pt_grid_date, status_asof, channel, purpose, product, rate_itm_bucket)
    LEFT JOIN (FROM cells WHERE rate_itm_bucket IS NULL) parent
        USING (pt_grid_date, status_asof, channel, purpose, product)
)
SELECT *,
    coalesce(cell_duration, 5.2) AS loan_eff_duration,
    current_upb::DECIMAL(24, 2) * pt_forecast AS weight,
    round(weight, 2) AS pt_weighted_upb,
    round(weight * locked_margin_pts * 0.01, 2) AS expected_lock_margin_usd,
    round(weight * price_move_pts * 0.01, 2) AS book_mtm_usd,
    round(weight * current_margin_pts * 0.01, 2) AS econ_usd,
    round(weight * loan_eff_duration * 0.0001, 2) AS book_dv01_usd
FROM scored
