-- Overruns per user in the global latest month, names sorted, NULL list when none.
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
dcat AS (
    SELECT c.category_id, g.name AS group_name
    FROM categories c
    LEFT JOIN categories g ON g.category_id = coalesce(c.parent_category_id, c.category_id)
),
v AS (
    SELECT b.user_id, b.category_id, coalesce(ms.total_spend, 0) > b.limit_amount AS over_budget
    FROM budgets b
    LEFT JOIN ms ON ms.user_id = b.user_id AND ms.group_id = b.category_id AND ms.txn_month = b.period_month
    WHERE b.period_month = (SELECT max(txn_month) FROM e)
)
SELECT v.user_id, count(*) FILTER (WHERE over_budget) AS over_budget_count,
       CASE WHEN count(*) FILTER (WHERE over_budget) > 0 THEN
           list_sort(list(dcat.group_name) FILTER (WHERE over_budget AND dcat.group_name IS NOT NULL))
       END AS over_budget_categories
FROM v LEFT JOIN dcat ON dcat.category_id = v.category_id
GROUP BY v.user_id
