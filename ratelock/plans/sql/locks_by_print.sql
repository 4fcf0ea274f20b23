-- uses: print_times, moneyness_buckets, last_night_cells
-- Every lock's state and value at each print, and at the end of time, when all history is in.
WITH states AS (
    SELECT print_ts, lock_id, arg_max(change_seq, (status_ts, change_seq)) AS change_seq
    FROM (SELECT print_ts FROM print_times UNION ALL SELECT TIMESTAMPTZ 'infinity')
    JOIN lock_status_hist ON greatest(status_ts, ingested_ts) <= print_ts
    GROUP BY ALL
), resolved AS (
    SELECT print_ts, l.lock_id, h.status_ts, l.loan_id, l.channel, l.purpose, l.product, l.coupon_bucket,
        coalesce(l.hedge_coupon_bucket, l.coupon_bucket) AS hedge_coupon, h.status, h.net_price_current,
        h.status IN ('locked', 'approved', 'ctc', 'scheduled', 'funded') AS in_book, h.status = 'funded' AS is_funded,
        coalesce(h.upb, l.original_upb)::DECIMAL(24, 2) AS current_upb,
        coalesce(h.lock_net_price, l.lock_net_price) AS lock_price,
        coalesce(h.borrower_buy_price, l.borrower_buy_price) AS buy, coalesce(h.net_price_current, lock_price) AS price
    FROM states s
    JOIN (SELECT DISTINCT * FROM lock_status_hist) h USING (change_seq)
    JOIN rate_locks l ON l.lock_id = s.lock_id
)
SELECT r.*, if(is_funded, 1, coalesce(leaf.rate, parent.rate, 0.75))::DECIMAL(8, 6) AS pt,
    round(current_upb * pt, 2) AS pt_weighted_upb,
    round(current_upb * pt * (price - buy) * 0.01, 2) AS econ_usd,
    round(current_upb * pt * (price - lock_price) * 0.01, 2) AS book_mtm_usd,
    round(current_upb * pt * (lock_price - buy) * 0.01, 2) AS expected_lock_margin_usd,
    round(current_upb * pt * coalesce(if(leaf.rate IS NULL, parent.eff_duration, leaf.eff_duration), 5.2) * 0.0001, 2)
        AS book_dv01_usd
FROM (
    FROM resolved JOIN moneyness_buckets
        ON coalesce(price - lock_price, 1) > low AND coalesce(price - lock_price, 1) <= high
) r
LEFT JOIN last_night_cells leaf USING (status, channel, purpose, product, rate_itm_bucket)
LEFT JOIN (FROM last_night_cells WHERE rate_itm_bucket IS NULL) parent USING (status, channel, purpose, product)
