-- uses: intraday_print_job, intraday_attribution
WITH breaches AS (
    SELECT p.*, a.is_dirty, CASE
        WHEN tba_short_upb < 0.7 * hedgeable_upb OR tba_short_upb > 1.2 * hedgeable_upb THEN 'COVERAGE'
        WHEN least(book_dv01_usd, hedge_dv01_usd) > 0 AND abs(book_dv01_usd - hedge_dv01_usd) > 0.05 * book_dv01_usd
            THEN 'NET_DV01' END AS reason,
        if(reason = 'COVERAGE', hedgeable_upb - tba_short_upb,
            tba_short_upb * (book_dv01_usd - hedge_dv01_usd) / hedge_dv01_usd)
            AS gap
    FROM intraday_print_job p JOIN intraday_attribution a USING (print_ts)
    WHERE basis = 'last_print' AND coupon_bucket IS NOT NULL AND reason IS NOT NULL
)
SELECT print_ts, coupon_bucket, reason,
    (floor(least(abs(gap), 25000000) / 250000) * 250000)::DECIMAL(18, 2) AS ticket_notional,
    CASE WHEN ticket_notional = 0 THEN 'NONE' WHEN gap > 0 THEN 'SELL' ELSE 'PAIR_OFF' END AS ticket_action,
    (tba_short_upb + sign(gap) * ticket_notional) / nullif(hedgeable_upb, 0) AS coverage_after,
    is_dirty AND (reason = 'COVERAGE' AND coverage_after BETWEEN 0.7 AND 1.2) IS NOT TRUE AS frozen
FROM breaches
