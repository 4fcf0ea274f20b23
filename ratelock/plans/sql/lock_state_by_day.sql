-- Every lock on every day since it was locked, through the live day.
WITH changes AS (
    SELECT DISTINCT ON (lock_id, status_ts) * FROM lock_status_hist ORDER BY lock_id, status_ts, change_seq DESC
), lock_days AS (
    SELECT *,
        lock_id IN (SELECT lock_id FROM lock_status_hist) AS has_history,
        unnest(generate_series(greatest(lock_ts::DATE, DATE '2025-03-01'), DATE '2026-07-01', INTERVAL 1 DAY))::DATE
            AS as_of_date
    FROM rate_locks
)
SELECT l.lock_id, l.as_of_date, l.loan_id, l.channel, l.product, l.purpose, l.coupon_bucket,
    coalesce(c.status, CASE WHEN l.has_history THEN 'locked' ELSE l.status END) AS status_asof,
    coalesce(c.upb, l.original_upb) AS current_upb,
    coalesce(c.lock_net_price, l.lock_net_price) AS lock_net_price,
    coalesce(c.borrower_buy_price, l.borrower_buy_price) AS borrower_buy_price,
    c.net_price_current, c.days_to_expire,
    coalesce(l.hedge_coupon_bucket, l.coupon_bucket) AS hedge_coupon
FROM lock_days l
ASOF LEFT JOIN changes c ON c.lock_id = l.lock_id AND c.status_ts < (l.as_of_date + 1)::TIMESTAMPTZ
