-- Newest net worth against the sixth newest snapshot month.
WITH nw AS (
    SELECT a.user_id, CAST(date_trunc('month', b.as_of_date) AS DATE) AS balance_month, sum(b.balance) AS net_worth
    FROM account_balances b JOIN accounts a ON a.account_id = b.account_id
    GROUP BY 1, 2
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY balance_month DESC) AS rn FROM nw
)
SELECT user_id,
       max(net_worth) FILTER (WHERE rn = 1) AS net_worth_latest,
       max(net_worth) FILTER (WHERE rn = 6) AS net_worth_6m_ago,
       max(net_worth) FILTER (WHERE rn = 1) - max(net_worth) FILTER (WHERE rn = 6) AS net_worth_6m_change
FROM ranked GROUP BY user_id
