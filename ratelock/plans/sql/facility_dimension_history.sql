WITH daily AS (
    SELECT facility_code, fund_date AS effective_from,
        arg_max({committed_capacity: committed_capacity, advance_rate: advance_rate, spread_bps: spread_bps}, draw_id)
            AS terms
    FROM warehouse_draws
    WHERE committed_capacity IS NOT NULL AND advance_rate IS NOT NULL AND spread_bps IS NOT NULL
    GROUP BY ALL
), changes AS (
    FROM daily QUALIFY terms IS DISTINCT FROM lag(terms) OVER (PARTITION BY facility_code ORDER BY effective_from)
)
SELECT facility_code, effective_from,
    lead(effective_from) OVER (PARTITION BY facility_code ORDER BY effective_from) AS effective_to,
    effective_to IS NULL AS is_current, terms.*
FROM changes
