-- Every user's full net-worth history, ascending.
WITH nw AS (
    SELECT a.user_id, CAST(date_trunc('month', b.as_of_date) AS DATE) AS balance_month, sum(b.balance) AS net_worth
    FROM account_balances b JOIN accounts a ON a.account_id = b.account_id
    GROUP BY 1, 2
)
SELECT u.user_id,
       coalesce(list({'month': nw.balance_month, 'net_worth': CAST(nw.net_worth AS DOUBLE)} ORDER BY nw.balance_month)
                FILTER (WHERE nw.user_id IS NOT NULL), []) AS points
FROM users u LEFT JOIN nw ON nw.user_id = u.user_id GROUP BY u.user_id
