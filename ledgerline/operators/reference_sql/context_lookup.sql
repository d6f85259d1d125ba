-- Every context row in user order (the lookup without an id list).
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
cf AS (
    SELECT user_id, txn_month,
           coalesce(sum(amount) FILTER (WHERE direction = 'credit' AND category_kind = 'income'), 0) AS total_income,
           coalesce(sum(amount) FILTER (WHERE direction = 'debit' AND category_kind = 'expense'), 0) AS total_spend
    FROM e GROUP BY user_id, txn_month
),
lm AS (SELECT max(txn_month) AS latest_month FROM cf),
nw AS (
    SELECT a.user_id, CAST(date_trunc('month', b.as_of_date) AS DATE) AS balance_month, sum(b.balance) AS net_worth
    FROM account_balances b JOIN accounts a ON a.account_id = b.account_id
    GROUP BY 1, 2
),
nwr AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY balance_month DESC) AS rn FROM nw),
nwc AS (
    SELECT user_id, max(net_worth) FILTER (WHERE rn = 1) AS latest, max(net_worth) FILTER (WHERE rn = 6) AS ago
    FROM nwr GROUP BY user_id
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
),
peer AS (
    SELECT user_id, txn_month,
           sign(s) * ((2 * abs(s) + n) // (2 * n)) / 100.0 AS peer_avg_spend,
           CASE WHEN s <> 0 THEN sign(y) * sign(s) * ((2 * abs(y) + abs(s)) // (2 * abs(s))) / 10.0 END AS pct_of_peer
    FROM x
),
top AS (
    SELECT user_id, group_name, total_spend FROM ms WHERE txn_month = (SELECT latest_month FROM lm)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY total_spend DESC, group_id) = 1
),
dcat AS (
    SELECT c.category_id, g.name AS group_name
    FROM categories c LEFT JOIN categories g ON g.category_id = coalesce(c.parent_category_id, c.category_id)
),
v AS (
    SELECT b.user_id, dcat.group_name, coalesce(ms.total_spend, 0) > b.limit_amount AS over_budget
    FROM budgets b
    LEFT JOIN ms ON ms.user_id = b.user_id AND ms.group_id = b.category_id AND ms.txn_month = b.period_month
    LEFT JOIN dcat ON dcat.category_id = b.category_id
    WHERE b.period_month = (SELECT latest_month FROM lm)
),
ob AS (
    SELECT user_id, count(*) FILTER (WHERE over_budget) AS n,
           CASE WHEN count(*) FILTER (WHERE over_budget) > 0 THEN
               list_sort(list(group_name) FILTER (WHERE over_budget AND group_name IS NOT NULL)) END AS names
    FROM v GROUP BY user_id
),
ser AS (
    SELECT user_id, list({'month': txn_month, 'spend': total_spend} ORDER BY txn_month) AS s
    FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY txn_month DESC) AS rn FROM cf) WHERE rn <= 6
    GROUP BY user_id
),
brk AS (
    SELECT user_id, list({'category': group_name, 'spend': total_spend} ORDER BY total_spend DESC, group_id) AS b
    FROM ms WHERE txn_month = (SELECT latest_month FROM lm) GROUP BY user_id
)
SELECT u.user_id, u.income_band, lm.latest_month,
       cfl.total_income AS last_month_income, cfl.total_spend AS last_month_spend,
       cfl.total_income - cfl.total_spend AS last_month_net,
       top.group_name AS top_category, top.total_spend AS top_category_spend,
       coalesce(ob.n, 0) AS over_budget_count, ob.names AS over_budget_categories,
       nwc.latest AS net_worth_latest, nwc.ago AS net_worth_6m_ago, nwc.latest - nwc.ago AS net_worth_6m_change,
       peer.peer_avg_spend, peer.pct_of_peer, ser.s AS monthly_spend_6m, brk.b AS category_breakdown
FROM users u
CROSS JOIN lm
LEFT JOIN cf cfl ON cfl.user_id = u.user_id AND cfl.txn_month = lm.latest_month
LEFT JOIN top ON top.user_id = u.user_id
LEFT JOIN ob ON ob.user_id = u.user_id
LEFT JOIN nwc ON nwc.user_id = u.user_id
LEFT JOIN peer ON peer.user_id = u.user_id AND peer.txn_month = lm.latest_month
LEFT JOIN ser ON ser.user_id = u.user_id
LEFT JOIN brk ON brk.user_id = u.user_id
ORDER BY u.user_id
