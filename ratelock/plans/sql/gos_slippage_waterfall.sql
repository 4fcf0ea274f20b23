-- uses: sold_loans
WITH summed AS (
    SELECT date_trunc('month', sale_date)::DATE AS sale_month, channel, sum(sold_upb) AS upb,
        sum(slippage_usd) AS slippage, [
        round(sum(sold_upb * (sale_price_pts - lock_net_price)) * 0.01, 2),
        round(sum(sold_upb * srp_pts) * 0.01, 2),
        -round(sum(sold_upb * llpa_pts) * 0.01, 2),
        -round(sum(sold_upb * gfee_pts) * 0.01 + sum(file_fee_usd), 2),
        -sum(carry_usd), sum(nim_usd), sum(pairoff_pnl_usd)
    ] AS causes
    FROM sold_loans
    WHERE slippage_usd IS NOT NULL
    GROUP BY ALL
), steps AS (
    SELECT *, list_append(causes, slippage - list_sum(causes)) AS amounts,
        unnest(range(1, 9))::INT AS step_no FROM summed
)
SELECT sale_month, channel, step_no,
    ['price', 'srp', 'llpa', 'fees', 'carry', 'nim', 'hedge', 'rounding'][step_no] AS step_name,
    amounts[step_no] AS amount_usd, list_sum(amounts[:step_no]) AS running_usd,
    10000 * amount_usd / nullif(upb, 0) AS amount_bps
FROM steps
