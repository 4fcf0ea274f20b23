-- uses: latest_advices
WITH bids AS (
    SELECT q.loan_id, q.route_code, s.route_code AS taken_route, s.sold_upb, arg_max(net_price_pts, quote_ts) AS price
    FROM best_ex_quotes q LEFT JOIN latest_advices s USING (loan_id)
    WHERE net_price_pts IS NOT NULL AND (quote_ts::DATE <= sale_date) IS NOT FALSE
    GROUP BY ALL
)
SELECT loan_id, count(*) AS n_routes, first(route_code ORDER BY price DESC, route_code) AS best_route, taken_route,
    max(price) AS best_price_pts, max(price) FILTER (route_code = taken_route) AS taken_price_pts,
    best_price_pts - taken_price_pts AS gap_pts, round(sold_upb::DECIMAL(24, 2) * gap_pts * 0.01, 2) AS gap_usd
FROM bids
GROUP BY loan_id, taken_route, sold_upb
