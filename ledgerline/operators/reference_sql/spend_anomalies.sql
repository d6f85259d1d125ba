-- Spend spikes against the user's own earlier months (1.5 times their mean) or the band (above 150%).
WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM transactions ORDER BY transaction_id),
dc AS (
    SELECT c.category_id, c.kind FROM categories c
),
e AS (
    SELECT a.user_id, CAST(date_trunc('month', timezone('UTC', t.txn_ts)) AS DATE) AS txn_month,
           lower(trim(t.direction)) AS direction, t.amount, dc.kind
    FROM t JOIN accounts a ON a.account_id = t.account_id JOIN dc ON dc.category_id = t.category_id
),
cf AS (
    SELECT user_id, txn_month,
           coalesce(sum(amount) FILTER (WHERE direction = 'debit' AND kind = 'expense'), 0) AS total_spend
    FROM e GROUP BY 1, 2
),
lm AS (SELECT max(txn_month) AS m FROM cf),
r AS (
    SELECT cf.user_id, u.income_band, cf.txn_month, cf.total_spend, CAST(cf.total_spend * 100 AS HUGEINT) AS sc
    FROM cf JOIN users u ON u.user_id = cf.user_id
),
b AS (SELECT income_band, txn_month, sum(sc) AS s, count(*) AS n FROM r GROUP BY 1, 2),
peer AS (
    SELECT r.user_id,
           CASE WHEN b.s <> 0 THEN sign(r.sc * b.n * 1000) * sign(b.s)
                * ((2 * abs(r.sc * b.n * 1000) + abs(b.s)) // (2 * abs(b.s))) / 10.0 END AS pct_of_peer
    FROM r JOIN b USING (income_band, txn_month) WHERE r.txn_month = (SELECT m FROM lm)
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY txn_month DESC) AS rn FROM cf),
series AS (
    SELECT user_id, count(*) AS n, sum(total_spend) FILTER (WHERE rn > 1) AS earlier
    FROM ranked WHERE rn <= 6 GROUP BY user_id
),
latest AS (SELECT user_id, total_spend FROM cf WHERE txn_month = (SELECT m FROM lm))
SELECT u.user_id,
       coalesce(latest.total_spend IS NOT NULL AND series.n >= 2 AND latest.total_spend * (series.n - 1) > 1.5 * series.earlier, false) AS vs_trend,
       coalesce(peer.pct_of_peer > 150, false) AS vs_peers
FROM users u
LEFT JOIN latest ON latest.user_id = u.user_id
LEFT JOIN series ON series.user_id = u.user_id
LEFT JOIN peer ON peer.user_id = u.user_id
