-- Every account crossed with the 24 months ending 2026-06.
SELECT a.account_id, CAST(m.month AS DATE) AS month, CAST(last_day(m.month) AS DATE) AS month_end
FROM accounts a, (SELECT unnest(generate_series(DATE '2024-07-01', DATE '2026-06-01', INTERVAL 1 MONTH)) AS month) m
