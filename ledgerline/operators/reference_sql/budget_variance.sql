-- Each budget against the spend of its user, group and exact month; percent rounded in integer units.
WITH t AS (
    SELECT DISTINCT ON (transaction_id) * FROM transactions ORDER BY transaction_id
),
dc AS (
    SELECT c.category_id, c.name AS category_name, c.kind,
           coalesce(c.parent_category_id, c.category_id) AS group_id, g.name AS group_name
    FROM categories c
    LEFT JOIN categories g ON g.category_id = coalesce(c.parent_category_id, c.category_id)
),
e AS (
    SELECT t.transaction_id, a.user_id, t.account_id, t.merchant_id, t.txn_ts,
           CAST(timezone('UTC', t.txn_ts) AS DATE) AS txn_date,
           CAST(date_trunc('month', timezone('UTC', t.txn_ts)) AS DATE) AS txn_month,
           lower(trim(t.direction)) AS direction, t.amount, t.category_id,
           dc.category_name, dc.kind AS category_kind, dc.group_id, dc.group_name
    FROM t
    JOIN accounts a ON a.account_id = t.account_id
    JOIN dc ON dc.category_id = t.category_id
),
ms AS (
    SELECT user_id, txn_month, group_id, group_name, sum(amount) AS total_spend, count(*) AS txn_count
    FROM e WHERE direction = 'debit' AND category_kind = 'expense'
    GROUP BY user_id, txn_month, group_id, group_name
),
j AS (
    SELECT b.budget_id, b.user_id, b.category_id AS group_id, b.period_month, b.limit_amount,
           coalesce(ms.total_spend, 0) AS actual_spend
    FROM budgets b
    LEFT JOIN ms ON ms.user_id = b.user_id AND ms.group_id = b.category_id AND ms.txn_month = b.period_month
)
SELECT budget_id, user_id, group_id, period_month, limit_amount, actual_spend,
       actual_spend - limit_amount AS variance,
       CASE WHEN limit_amount <> 0 THEN
           sign(CAST(actual_spend * 100 AS HUGEINT)) * sign(CAST(limit_amount * 100 AS HUGEINT))
           * ((2 * abs(CAST(actual_spend * 100 AS HUGEINT)) * 1000 + abs(CAST(limit_amount * 100 AS HUGEINT)))
              // (2 * abs(CAST(limit_amount * 100 AS HUGEINT)))) / 10.0
       END AS pct_of_limit,
       CASE WHEN actual_spend > limit_amount THEN 'over'
            WHEN actual_spend >= limit_amount * 0.9 THEN 'near' ELSE 'under' END AS status,
       actual_spend > limit_amount AS over_budget
FROM j
