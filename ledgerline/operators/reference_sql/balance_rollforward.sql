-- Month-end balances rolled forward month by month with a recursive query (floor 50 for checking).
WITH RECURSIVE t AS (SELECT DISTINCT ON (transaction_id) * FROM transactions ORDER BY transaction_id),
flow AS (
    SELECT account_id, CAST(date_trunc('month', timezone('UTC', txn_ts)) AS DATE) AS month,
           sum(CASE lower(trim(direction)) WHEN 'credit' THEN amount WHEN 'debit' THEN -amount ELSE 0 END) AS flow
    FROM t GROUP BY 1, 2
),
opening AS (
    SELECT b.account_id, a.account_type, CAST(date_trunc('month', b.as_of_date) AS DATE) AS m0, b.balance
    FROM account_balances b JOIN accounts a ON a.account_id = b.account_id
    WHERE a.account_type IN ('checking', 'savings')
    QUALIFY row_number() OVER (PARTITION BY b.account_id ORDER BY b.as_of_date) = 1
),
roll(account_id, account_type, month, balance) AS (
    SELECT account_id, account_type, m0, CAST(balance AS DECIMAL(38, 2)) FROM opening WHERE m0 < DATE '2026-06-01'
    UNION ALL
    SELECT r.account_id, r.account_type, CAST(r.month + INTERVAL 1 MONTH AS DATE),
           CAST(CASE WHEN r.account_type = 'checking'
                     THEN greatest(r.balance + coalesce(f.flow, 0), 50.00)
                     ELSE r.balance + coalesce(f.flow, 0) END AS DECIMAL(38, 2))
    FROM roll r
    LEFT JOIN flow f ON f.account_id = r.account_id AND f.month = CAST(r.month + INTERVAL 1 MONTH AS DATE)
    WHERE r.month < DATE '2026-06-01'
)
SELECT r.account_id, CAST(last_day(r.month) AS DATE) AS as_of_date, r.balance
FROM roll r JOIN opening o ON o.account_id = r.account_id
WHERE r.month > o.m0
