-- uses: print_times, first_deliveries, stream_event_prints, locks_by_print, last_night_cells, intraday_print_job
WITH known AS (
    SELECT t.print_ts, e.*, lag({status: e.status}) OVER in_order AS previous
    FROM first_deliveries e
    JOIN stream_event_prints logged USING (event_id)
    JOIN print_times t ON logged.print_ts <= t.print_ts
    WINDOW in_order AS (PARTITION BY t.print_ts, e.lock_id ORDER BY e.event_ts, e.event_id)
), outcomes AS (
    SELECT print_ts, channel, purpose, product, event_type, if(previous IS NOT NULL, previous.status, (
        SELECT last(p.status ORDER BY p.event_ts, p.event_id) FROM known p
        WHERE p.print_ts = e.print_ts AND p.lock_id = e.prior_lock_id AND p.event_ts < e.event_ts
    )) AS status
    FROM known e
    WHERE event_type IN ('fund', 'fallout') AND event_ts::DATE = DATE '2026-07-01'
), overlays AS (
    SELECT print_ts, status, channel, purpose, product, count(*) AS n_outcomes,
        least(greatest((2000000 * count(*) FILTER (event_type = 'fund') + count(*)) // (2 * count(*)), 50000), 990000)
            AS millionths
    FROM outcomes
    WHERE status IN ('locked', 'approved', 'ctc', 'scheduled')
    GROUP BY ALL
), rescored AS (
    SELECT min_n, l.print_ts, hedge_coupon, is_funded, coalesce(n_outcomes >= min_n, false) AS is_overlaid,
        current_upb * if(is_overlaid, (millionths * 0.000001)::DECIMAL(8, 6), pt) AS weight,
        coalesce(if(leaf.rate IS NULL, parent.eff_duration, leaf.eff_duration), 5.2) AS duration
    FROM locks_by_print l
    LEFT JOIN overlays USING (print_ts, status, channel, purpose, product)
    LEFT JOIN last_night_cells leaf USING (status, channel, purpose, product, rate_itm_bucket)
    LEFT JOIN (FROM last_night_cells WHERE rate_itm_bucket IS NULL) parent USING (status, channel, purpose, product),
        (VALUES (1), (3)) AS minimums(min_n)
    WHERE in_book
)
SELECT minimums.min_n, p.print_ts, p.coupon_bucket, count(*) FILTER (is_overlaid) AS n_overlaid, p.locked_ptwlv,
    coalesce(sum(round(weight, 2)) FILTER (NOT is_funded), 0) AS overlay_ptwlv,
    coalesce(sum(round(weight * duration * 0.0001, 2)), 0) AS overlay_dv01_usd, p.pt_coverage,
    p.tba_short_upb / nullif(overlay_ptwlv + p.hfs_upb, 0) AS overlay_pt_coverage
FROM intraday_print_job p
CROSS JOIN (VALUES (1), (3)) AS minimums(min_n)
LEFT JOIN rescored r
    ON r.min_n = minimums.min_n AND r.print_ts = p.print_ts AND r.hedge_coupon IS NOT DISTINCT FROM p.coupon_bucket
WHERE hour(p.print_ts) > 0
GROUP BY minimums.min_n, p.print_ts, p.coupon_bucket, p.locked_ptwlv, p.pt_coverage, p.tba_short_upb, p.hfs_upb
