-- uses: history_days, facility_dimension_history
WITH balances AS (
    SELECT as_of_date, facility_code, count(*) FILTER (is_out) AS n_draws,
        coalesce(sum(draw_upb) FILTER (is_out), 0) AS outstanding,
        coalesce(sum(draw_upb) FILTER (is_out AND as_of_date - fund_date >= 30), 0) AS aging_30plus_upb
    FROM (
        SELECT *, repay_date IS NULL OR repay_date > as_of_date AS is_out
        FROM warehouse_draws JOIN history_days ON fund_date <= as_of_date
    )
    GROUP BY ALL
)
SELECT b.*, f.committed_capacity, f.committed_capacity - b.outstanding AS available
FROM balances b
ASOF LEFT JOIN facility_dimension_history f ON f.facility_code = b.facility_code AND f.effective_from <= b.as_of_date
