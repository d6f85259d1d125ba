-- Spend per group and merchant in each user's newest cashflow month, against the mean of up to five earlier ones.
WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM transactions ORDER BY transaction_id),
e AS (
    SELECT a.user_id, CAST(date_trunc('month', timezone('UTC', t.txn_ts)) AS DATE) AS m, t.merchant_id, t.amount,
           coalesce(c.parent_category_id, c.category_id) AS group_id, g.name AS group_name,
           lower(trim(t.direction)) = 'debit' AND c.kind = 'expense' AS counts
    FROM t
    JOIN accounts a ON a.account_id = t.account_id
    JOIN categories c ON c.category_id = t.category_id
    LEFT JOIN categories g ON g.category_id = coalesce(c.parent_category_id, c.category_id)
),
months AS (
    SELECT user_id, m, row_number() OVER (PARTITION BY user_id ORDER BY m DESC) AS age,
           least(count(*) OVER (PARTITION BY user_id), 6) - 1 AS earlier
    FROM (SELECT DISTINCT user_id, m FROM e)
),
s AS (
    SELECT e.user_id, max(m0.m) AS month, group_id, group_name, merchant_id, max(m0.earlier) AS n,
           coalesce(sum(amount) FILTER (WHERE months.age = 1), 0) AS spend,
           CAST(coalesce(sum(amount) FILTER (WHERE months.age > 1), 0) * 100 AS HUGEINT) AS cents
    FROM e
    JOIN months ON months.user_id = e.user_id AND months.m = e.m AND months.age <= 6
    JOIN months m0 ON m0.user_id = e.user_id AND m0.age = 1 AND m0.earlier > 0
    WHERE counts
    GROUP BY e.user_id, group_id, group_name, merchant_id
),
r AS (SELECT *, CAST(sign(cents) * ((2 * abs(cents) + n) // (2 * n)) AS DECIMAL(22, 0)) * 0.01 AS usual_spend FROM s)
SELECT r.user_id, month, group_id, group_name, r.merchant_id, merchants.name AS merchant_name, spend, usual_spend,
       spend - usual_spend AS change,
       row_number() OVER (PARTITION BY r.user_id ORDER BY spend - usual_spend DESC, group_id, r.merchant_id NULLS LAST) AS driver_rank
FROM r LEFT JOIN merchants ON merchants.merchant_id = r.merchant_id
