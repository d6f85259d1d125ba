-- Signed sum of balance snapshots per user and month.
WITH nw AS (
    SELECT a.user_id, CAST(date_trunc('month', b.as_of_date) AS DATE) AS balance_month, sum(b.balance) AS net_worth
    FROM account_balances b JOIN accounts a ON a.account_id = b.account_id
    GROUP BY 1, 2
)
SELECT * FROM nw
