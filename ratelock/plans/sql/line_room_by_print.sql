-- uses: warehouse_balance_daily, facility_dimension_history
-- Each credit line's room and price at every print of every weekday.
WITH lines AS (
    SELECT b.facility_code, b.available, f.spread_bps, (b.as_of_date + 1)::TIMESTAMPTZ AS sod_ts,
        unnest(generate_series(sod_ts + INTERVAL 13 HOUR, sod_ts + INTERVAL 21 HOUR, INTERVAL 15 MINUTE)) AS print_ts
    FROM warehouse_balance_daily b
    ASOF LEFT JOIN facility_dimension_history f
        ON f.facility_code = b.facility_code AND f.effective_from <= b.as_of_date
    WHERE isodow(b.as_of_date + 1) <= 5
)
SELECT print_ts, l.facility_code, spread_bps, greatest(available - coalesce(sum(funded_upb), 0), 0) AS room
FROM lines l
LEFT JOIN (SELECT DISTINCT * FROM funded_loans) f
    ON f.facility_code = l.facility_code AND fund_ts::DATE = sod_ts::DATE AND fund_ts <= print_ts
GROUP BY print_ts, l.facility_code, spread_bps, available
