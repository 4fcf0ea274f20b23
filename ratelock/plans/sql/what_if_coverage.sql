-- uses: closed_book, lots_by_day, moneyness_buckets
WITH shocked AS (
    SELECT *, unnest([-1, -0.5, -0.25, 0, 0.25, 0.5, 1])::DECIMAL(12, 6) AS shock_pts
    FROM (
        SELECT * EXCLUDE (rate_itm_bucket, pt_forecast) REPLACE (hedge_coupon AS coupon_bucket) FROM closed_book
        UNION ALL BY NAME
        FROM lots_by_day
    )
    WHERE as_of_date = DATE '2026-06-30'
), cells AS (
    SELECT * RENAME (as_of_date AS pt_grid_date, status AS status_asof) FROM pt_grids WHERE status <> 'funded'
), rescored AS (
    SELECT s.*,
        current_upb::DECIMAL(24, 2)
            * if(is_funded, 1, least(greatest(coalesce(leaf.pt_forecast, parent.pt_forecast, 0.75), 0.05), 0.99)) AS w,
        coalesce(if(leaf.pt_forecast IS NULL, parent.eff_duration, leaf.eff_duration), 5.2) AS duration
    FROM (
        FROM shocked JOIN moneyness_buckets
        ON coalesce(price_move_pts + shock_pts, 1) > low AND coalesce(price_move_pts + shock_pts, 1) <= high
    ) s
    LEFT JOIN cells leaf USING (pt_grid_date, status_asof, channel, purpose, product, rate_itm_bucket)
    LEFT JOIN (FROM cells WHERE rate_itm_bucket IS NULL) parent
        USING (pt_grid_date, status_asof, channel, purpose, product)
), summed AS (
    SELECT shock_pts, coupon_bucket,
        coalesce(sum(round(w, 2)) FILTER (NOT is_funded), 0) AS locked_ptwlv,
        coalesce(sum(round(w, 2)), 0) AS hedgeable_upb,
        coalesce(sum(round(w * (current_margin_pts + shock_pts) * 0.01, 2)), 0) AS econ_usd,
        coalesce(sum(round(w * duration * 0.0001, 2)), 0) AS book_dv01_usd,
        coalesce(sum(short_upb), 0) AS tba_short_upb,
        coalesce(sum(round(short_upb * (price_pts - mark_price_pts - shock_pts) * 0.01, 2)), 0) AS hedge_mtm_usd
    FROM rescored
    GROUP BY ALL
)
SELECT s.*, s.econ_usd + s.hedge_mtm_usd - base.econ_usd - base.hedge_mtm_usd AS net_change_usd,
    s.tba_short_upb / nullif(s.hedgeable_upb, 0) AS pt_coverage
FROM summed s JOIN summed base ON base.shock_pts = 0 AND base.coupon_bucket IS NOT DISTINCT FROM s.coupon_bucket
