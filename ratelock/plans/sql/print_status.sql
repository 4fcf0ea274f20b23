-- uses: intraday_print_job, intraday_attribution, marks_by_print, stream_event_prints
WITH desk AS (
    SELECT print_ts, sum(tba_short_upb) / nullif(sum(hedgeable_upb), 0) AS pt_coverage,
        sum(book_dv01_usd - hedge_dv01_usd) / nullif(sum(book_dv01_usd), 0) AS net_dv01_pct
    FROM intraday_print_job
    GROUP BY ALL
), jumps AS (
    SELECT m.print_ts, bool_or(abs(m.tba_price_pts - before.tba_price_pts) >= 0.25) AS jumped
    FROM marks_by_print m JOIN marks_by_print before
        ON before.print_ts = m.previous_ts AND before.coupon_bucket = m.coupon_bucket
    GROUP BY ALL
), arrivals AS (
    SELECT print_ts, 10 * sum(upb * late_arrival_ind::INT) > sum(upb) AS is_late FROM stream_event_prints GROUP BY ALL
)
SELECT print_ts,
    list_filter([
        if(pt_coverage NOT BETWEEN 0.7 AND 1.2, 'COVERAGE', NULL), if(is_dirty, 'DIRTY', NULL),
        if(abs(net_dv01_pct) > 0.05, 'NET_DV01', NULL), if(jumped, 'TBA_JUMP', NULL)
    ], lambda code: code IS NOT NULL) AS trigger_codes,
    CASE WHEN is_dirty THEN 'FAIL' WHEN len(trigger_codes) > 0 THEN 'WARN' ELSE 'OK' END AS status,
    is_late IS TRUE AS provisional, pt_coverage, net_dv01_pct
FROM intraday_attribution LEFT JOIN desk USING (print_ts) LEFT JOIN jumps USING (print_ts) LEFT JOIN arrivals
    USING (print_ts)
WHERE basis = 'last_print'
