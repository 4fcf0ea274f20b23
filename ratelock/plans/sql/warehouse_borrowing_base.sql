-- uses: warehouse_balance_daily, facility_dimension_history
WITH secured AS (
    SELECT d.*, f.funded_upb, f.funded_upb - d.draw_upb AS own_cash
    FROM warehouse_draws d LEFT JOIN (SELECT DISTINCT loan_id, funded_upb FROM funded_loans) f USING (loan_id)
), sums AS (
    SELECT b.as_of_date, b.facility_code, b.outstanding, count(draw_id) - count(own_cash) AS n_unknown,
        coalesce(sum(funded_upb) FILTER (own_cash IS NOT NULL), 0) AS collateral_upb,
        coalesce(sum(own_cash), 0) AS own_cash_usd,
        coalesce(sum(funded_upb) FILTER (own_cash IS NOT NULL AND as_of_date - fund_date < 30), 0) AS eligible_upb
    FROM warehouse_balance_daily b
    LEFT JOIN secured d ON d.facility_code = b.facility_code AND d.fund_date <= b.as_of_date
        AND coalesce(d.repay_date, DATE 'infinity') > b.as_of_date
    GROUP BY ALL
)
SELECT s.*, f.advance_rate, round(eligible_upb::DECIMAL(24, 2) * f.advance_rate, 2) AS borrowing_base_usd,
    if(outstanding < borrowing_base_usd, 0, outstanding - borrowing_base_usd) AS shortfall_usd
FROM sums s
ASOF LEFT JOIN facility_dimension_history f ON f.facility_code = s.facility_code AND f.effective_from <= s.as_of_date
