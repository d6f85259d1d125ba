-- Latest-month group spend per user, highest first, ties by group id.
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
)
SELECT user_id, list({'category': group_name, 'spend': total_spend} ORDER BY total_spend DESC, group_id) AS category_breakdown
FROM ms WHERE txn_month = (SELECT max(txn_month) FROM e) GROUP BY user_id
