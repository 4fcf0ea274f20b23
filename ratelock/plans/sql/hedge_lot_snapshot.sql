-- uses: lots_by_day
SELECT * EXCLUDE (tba_eff_duration),
    round(short_upb * (price_pts - mark_price_pts) * 0.01, 2) AS mtm_usd,
    round(short_upb * tba_eff_duration * 0.0001, 2) AS dv01_usd
FROM lots_by_day
