-- Group spend in each user's own latest cashflow month, highest first.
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
cf AS (
    SELECT user_id, txn_month,
           coalesce(sum(amount) FILTER (WHERE direction = 'credit' AND category_kind = 'income'), 0) AS total_income,
           coalesce(sum(amount) FILTER (WHERE direction = 'debit' AND category_kind = 'expense'), 0) AS total_spend
    FROM e GROUP BY user_id, txn_month
),
ms AS (
    SELECT user_id, txn_month, group_id, group_name, sum(amount) AS total_spend, count(*) AS txn_count
    FROM e WHERE direction = 'debit' AND category_kind = 'expense'
    GROUP BY user_id, txn_month, group_id, group_name
),
own AS (SELECT user_id, max(txn_month) AS month FROM cf GROUP BY user_id)
SELECT u.user_id, own.month,
       coalesce(list({'category': ms.group_name, 'spend': CAST(ms.total_spend AS DOUBLE), 'txn_count': ms.txn_count}
                     ORDER BY ms.total_spend DESC, ms.group_id) FILTER (WHERE ms.user_id IS NOT NULL), []) AS categories
FROM users u
LEFT JOIN own ON own.user_id = u.user_id
LEFT JOIN ms ON ms.user_id = u.user_id AND ms.txn_month = own.month
GROUP BY u.user_id, own.month
