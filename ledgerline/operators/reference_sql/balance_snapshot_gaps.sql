-- Month-ends between each account's first and last month-end snapshot with no snapshot.
WITH e AS (SELECT account_id, as_of_date FROM account_balances WHERE as_of_date = last_day(as_of_date)),
s AS (SELECT account_id, min(as_of_date) AS f, max(as_of_date) AS l FROM e GROUP BY 1),
x AS (
    SELECT s.account_id, CAST(last_day(m) AS DATE) AS missing_month_end
    FROM s, unnest(generate_series(CAST(date_trunc('month', s.f) AS DATE), CAST(date_trunc('month', s.l) AS DATE), INTERVAL 1 MONTH)) AS g(m)
)
SELECT account_id, missing_month_end FROM x
WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.account_id = x.account_id AND e.as_of_date = x.missing_month_end)
