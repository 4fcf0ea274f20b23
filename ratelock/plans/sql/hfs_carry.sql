-- Interest is worked out in whole units of 1e-8 dollars, since a decimal quotient would be a double.
WITH accrued AS (
    SELECT d.*, f.note_rate - d.warehouse_rate AS net_rate,
        greatest(coalesce(repay_date, DATE '2026-06-30') - fund_date, 0)::INT AS days_on_line,
        (draw_upb::DECIMAL(30, 2) * warehouse_rate * 100000000)::HUGEINT * days_on_line AS carry_units,
        (draw_upb::DECIMAL(30, 2) * net_rate * 100000000)::HUGEINT * days_on_line AS nim_units
    FROM warehouse_draws d LEFT JOIN (SELECT DISTINCT * FROM funded_loans) f USING (loan_id)
)
SELECT draw_id, loan_id, facility_code, days_on_line,
    (sign(carry_units) * ((abs(carry_units) + 180000000) // 360000000))::BIGINT * 0.01 AS carry_usd,
    (sign(nim_units) * ((abs(nim_units) + 180000000) // 360000000))::BIGINT * 0.01 AS nim_usd,
    warehouse_rate::DOUBLE * days_on_line / 3.6 AS carry_pts, net_rate::DOUBLE * days_on_line / 3.6 AS nim_pts
FROM accrued
