-- uses: closed_book
WITH held AS (
    SELECT dense_rank() OVER (ORDER BY as_of_date) AS date_no, b.*, m.tba_price_pts
    FROM closed_book b
    ASOF LEFT JOIN (SELECT DISTINCT coupon_bucket, mark_ts, tba_price_pts FROM tba_marks) m
        ON m.coupon_bucket = b.hedge_coupon AND m.mark_ts < (b.as_of_date + 1)::TIMESTAMPTZ
), moves AS (
    SELECT date_trunc('month', h1.as_of_date)::DATE AS month_start, h1.hedge_coupon, h0.weight,
        h1.price - h0.price AS x, h1.tba_price_pts - h0.tba_price_pts AS t,
        h0.weight IS NOT NULL AND x - t IS NOT NULL AS measured
    FROM held h0 JOIN held h1 ON h1.lock_id = h0.lock_id AND h1.date_no = h0.date_no + 1
)
SELECT month_start, hedge_coupon AS coupon_bucket, count(*) AS lock_days, count(*) FILTER (measured) AS n_measured,
    sum(if(measured, round(weight * x * 0.01, 2), 0)) AS pnl_market,
    sum(if(measured, round(weight * t * 0.01, 2), 0)) AS pnl_tba,
    pnl_market - pnl_tba AS pnl_basis, sqrt(avg((x - t)::DOUBLE ** 2) FILTER (measured)) AS basis_rms_pts
FROM moves
GROUP BY 1, 2
