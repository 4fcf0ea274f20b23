-- uses: lock_state_by_day, moneyness_buckets
-- The resolved locks as known at the last close and at each of the twelve month ends before it.
WITH known AS (
    SELECT s.as_of_date, s.status_asof, l.*,
        (SELECT min(fund_ts) FROM funded_loans f WHERE f.lock_id = l.lock_id AND fund_ts::DATE <= s.as_of_date)
            AS fund_ts
    FROM lock_state_by_day s JOIN rate_locks l USING (lock_id)
    WHERE s.as_of_date = last_day(s.as_of_date) AND s.as_of_date >= DATE '2025-06-30'
), featured AS (
    SELECT DISTINCT ON (k.as_of_date, k.lock_id)
        k.as_of_date, k.lock_id, k.lock_ts::DATE AS lock_date, coalesce(k.fund_ts, k.expire_ts) AS resolve_ts,
        k.channel, k.product, k.purpose, coalesce(h.status, 'locked') AS last_open_status,
        coalesce(h.days_to_expire, 15) AS days_to_expire, (k.fund_ts IS NOT NULL)::INT AS funded_ind, k.original_upb,
        coalesce(h.net_price_current, k.lock_net_price) - k.lock_net_price AS price_move_pts,
        k.lock_net_price - k.borrower_buy_price AS margin
    FROM known k
    LEFT JOIN lock_status_hist h ON h.lock_id = k.lock_id AND h.status IN ('locked', 'approved', 'ctc', 'scheduled')
        AND h.status_ts < coalesce(k.fund_ts, k.expire_ts) AND h.status_ts::DATE <= k.as_of_date
    WHERE k.fund_ts IS NOT NULL OR k.expire_ts::DATE <= k.as_of_date
        OR k.status_asof IN ('funded', 'sold', 'fallen_out', 'expired', 'withdrawn', 'denied')
    ORDER BY k.as_of_date, k.lock_id, h.status_ts DESC, h.change_seq DESC
)
SELECT featured.*, rate_itm_bucket, resolve_ts >= as_of_date - INTERVAL 12 MONTH AS is_recent
FROM featured JOIN moneyness_buckets ON coalesce(price_move_pts, 1) > low AND coalesce(price_move_pts, 1) <= high
