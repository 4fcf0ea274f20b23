-- uses: history_days
SELECT as_of_date, grain, date_trunc(grain, as_of_date)::DATE AS period_start
FROM (SELECT as_of_date, unnest(['day', 'week', 'month', 'quarter']) AS grain FROM history_days)
UNION ALL
SELECT as_of_date, 'all', NULL FROM history_days
