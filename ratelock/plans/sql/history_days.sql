SELECT day::DATE AS as_of_date
FROM generate_series(DATE '2025-03-01', DATE '2026-06-30', INTERVAL 1 DAY) AS days(day)
