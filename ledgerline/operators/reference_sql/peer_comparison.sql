-- Spend against the band mean, rounded once from the exact mean in integer cents.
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
r AS (
    SELECT cf.user_id, u.income_band, cf.txn_month, cf.total_spend, CAST(cf.total_spend * 100 AS HUGEINT) AS sc
    FROM cf JOIN users u ON u.user_id = cf.user_id
),
b AS (
    SELECT income_band, txn_month, sum(sc) AS s, count(*) AS n FROM r GROUP BY 1, 2
),
x AS (
    SELECT r.*, b.s, CAST(b.n AS HUGEINT) AS n, r.sc * b.n - b.s AS d, r.sc * b.n * 1000 AS y
    FROM r JOIN b USING (income_band, txn_month)
)
SELECT user_id, income_band, txn_month, total_spend,
       sign(s) * ((2 * abs(s) + n) // (2 * n)) / 100.0 AS peer_avg_spend,
       sign(d) * ((2 * abs(d) + n) // (2 * n)) / 100.0 AS spend_vs_peer,
       CASE WHEN s <> 0 THEN sign(y) * sign(s) * ((2 * abs(y) + abs(s)) // (2 * abs(s))) / 10.0 END AS pct_of_peer
FROM x
