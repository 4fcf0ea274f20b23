WITH numbered AS (
    SELECT *, (lock_id IS NOT NULL)::INT AS y,
        row_number() OVER (PARTITION BY application_no ORDER BY viewed_ts, view_id) AS view_no
    FROM sheet_views
    WHERE viewed_ts < TIMESTAMPTZ '2026-07-01 00:00:00+00'
), deciding AS (
    SELECT DISTINCT ON (application_no) * FROM numbered ORDER BY application_no, y DESC, if(y = 1, view_no, -view_no)
), priced AS (
    SELECT DISTINCT ON (application_no) v.channel, y, (borrower_buy_price - rival_buy_price)::DOUBLE AS x
    FROM deciding v
    LEFT JOIN rate_sheets s ON s.channel = v.channel AND s.product = v.product AND published_ts <= viewed_ts
    ORDER BY application_no, published_ts DESC, sheet_id DESC
)
SELECT channel, count(*) AS n_applications, count(*) FILTER (y = 1) AS n_locked, count(x) AS n_priced,
    avg(y) AS lock_rate, if(var_pop(x) < 1e-8, 0, covar_pop(y, x) / var_pop(x)) AS lock_beta_per_point
FROM priced
GROUP BY channel
