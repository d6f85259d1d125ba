-- Name, band, own latest cashflow month with totals, own latest net worth, money as double.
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
nw AS (
    SELECT a.user_id, CAST(date_trunc('month', b.as_of_date) AS DATE) AS balance_month, sum(b.balance) AS net_worth
    FROM account_balances b JOIN accounts a ON a.account_id = b.account_id
    GROUP BY 1, 2
),
lc AS (SELECT * FROM cf QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY txn_month DESC) = 1),
ln AS (SELECT * FROM nw QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY balance_month DESC) = 1)
SELECT u.user_id, u.full_name, u.income_band, lc.txn_month AS latest_month,
       CAST(lc.total_income AS DOUBLE) AS last_month_income, CAST(lc.total_spend AS DOUBLE) AS last_month_spend,
       CAST(lc.total_income - lc.total_spend AS DOUBLE) AS last_month_net, CAST(ln.net_worth AS DOUBLE) AS net_worth_latest
FROM users u LEFT JOIN lc ON lc.user_id = u.user_id LEFT JOIN ln ON ln.user_id = u.user_id
