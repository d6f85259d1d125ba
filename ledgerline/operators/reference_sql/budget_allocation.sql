-- Group budgets as shares of each user-month's income, at least 0.01, rounded half away from zero.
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
shares(group_name, share) AS (VALUES ('Food', 0.14), ('Transport', 0.06), ('Shopping', 0.08), ('Entertainment', 0.04)),
g AS (SELECT c.category_id, s.share FROM categories c JOIN shares s ON s.group_name = c.name WHERE c.parent_category_id IS NULL)
SELECT cf.user_id, g.category_id, cf.txn_month AS period_month,
       greatest(round(CAST(cf.total_income AS DECIMAL(30, 4)) * CAST(g.share AS DECIMAL(4, 2)), 2), 0.01) AS limit_amount
FROM cf, g
