-- uses: lock_event_load
WITH daily AS (
    SELECT event_ts::DATE AS event_date, channel, sum(extension_giveaway_usd) AS extension_giveaway_usd,
        -coalesce(sum(renego_cost_usd), 0) AS renego_give_usd,
        coalesce(sum(upb_after) FILTER (event_type = 'lock'), 0) AS locked_upb
    FROM lock_event_load
    GROUP BY ALL
)
SELECT *, extension_giveaway_usd + renego_give_usd AS leakage_usd,
    sum(leakage_usd) OVER so_far AS mtd_leakage_usd, round(0.0006 * sum(locked_upb) OVER so_far, 2) AS mtd_budget_usd,
    mtd_leakage_usd > mtd_budget_usd AS over_budget
FROM daily
WINDOW so_far AS (PARTITION BY channel, date_trunc('month', event_date) ORDER BY event_date)
