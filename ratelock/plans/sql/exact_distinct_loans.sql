-- uses: closed_book, reporting_periods
SELECT grain, period_start, channel, count(*) AS lock_days, count(DISTINCT loan_id) AS n_loans
FROM closed_book JOIN reporting_periods USING (as_of_date)
WHERE grain IN ('month', 'quarter', 'all')
GROUP BY ALL
