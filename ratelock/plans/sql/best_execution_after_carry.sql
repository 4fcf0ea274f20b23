-- uses: latest_advices
-- Means and carry are in millionths, so that whole numbers round them exactly.
WITH sales AS (
    SELECT s.*, (s.sale_date - f.fund_ts::DATE) * 1000000 AS days,
        (s.msr_fv_pts::DECIMAL(24, 6) * 1000000)::BIGINT AS msr
    FROM latest_advices s LEFT JOIN (SELECT DISTINCT loan_id, fund_ts FROM funded_loans) f USING (loan_id)
), means AS (
    SELECT route_code, grouping(route_code) = 1 AS is_overall,
        (2 * sum(days) + sign(sum(days)) * count(days)) // (2 * count(days)) AS wait,
        (2 * sum(msr) + sign(sum(msr)) * count(msr)) // (2 * count(msr)) AS servicing
    FROM sales
    GROUP BY ROLLUP (route_code)
), bids AS (
    SELECT DISTINCT ON (q.loan_id, q.route_code) q.*, s.route_code AS taken_route, s.sold_upb,
        coalesce(s.msr, (SELECT servicing FROM means WHERE is_overall), 0) AS servicing,
        coalesce(m.wait, (SELECT wait FROM means WHERE is_overall), 0) * coalesce((
            SELECT (last(warehouse_rate ORDER BY fund_date, draw_id)::DECIMAL(24, 6) * 1000000)::BIGINT
            FROM warehouse_draws d WHERE d.loan_id = q.loan_id
        ), 0) AS interest
    FROM best_ex_quotes q
    LEFT JOIN sales s USING (loan_id)
    LEFT JOIN means m ON m.route_code = q.route_code
    WHERE net_price_pts IS NOT NULL AND (quote_ts::DATE <= sale_date) IS NOT FALSE
    ORDER BY q.loan_id, q.route_code, quote_ts DESC
), netted AS (
    SELECT *, ((interest + sign(interest) * 1800000) // 3600000)::BIGINT * 0.000001 AS carry,
        net_price_pts - carry - if(basis = 'cash' AND includes_msr, servicing::BIGINT * 0.000001, 0) AS proceeds
    FROM bids, (VALUES ('economic'), ('cash')) AS bases(basis)
)
SELECT loan_id, basis, first(route_code ORDER BY proceeds DESC, route_code) AS best_route, taken_route,
    first(carry ORDER BY proceeds DESC, route_code) AS carry_pts, max(proceeds) AS proceeds_pts,
    (proceeds_pts - max(proceeds) FILTER (route_code = taken_route))::DECIMAL(12, 6) AS gap_pts,
    round(sold_upb::DECIMAL(24, 2) * gap_pts * 0.01, 2) AS gap_usd
FROM netted
GROUP BY loan_id, basis, taken_route, sold_upb
