-- uses: best_execution, latest_advices
WITH sold AS (
    SELECT *, CASE WHEN gap_pts IS NOT NULL THEN 'compared' WHEN n_routes > 0 THEN 'unquoted' ELSE 'no_bid' END AS kind
    FROM latest_advices LEFT JOIN best_execution USING (loan_id)
)
SELECT date_trunc('month', sale_date)::DATE AS sale_month, route_code AS taken_route, count(*) AS n_sold,
    count(*) FILTER (kind = 'compared') AS n_compared,
    count(*) FILTER (kind = 'unquoted') AS n_unquoted,
    count(*) FILTER (kind = 'no_bid') AS n_no_bid,
    coalesce(sum(sold_upb) FILTER (kind = 'compared'), 0) AS compared_upb,
    coalesce(sum(sold_upb) FILTER (kind = 'unquoted'), 0) AS unquoted_upb,
    coalesce(sum(sold_upb) FILTER (kind = 'no_bid'), 0) AS no_bid_upb,
    avg((gap_pts = 0)::INT) AS best_share, coalesce(sum(COLUMNS(['sold_upb', 'gap_usd'])), 0),
    10000 * coalesce(sum(gap_usd), 0) / nullif(compared_upb, 0) AS gap_bps
FROM sold
GROUP BY 1, 2
