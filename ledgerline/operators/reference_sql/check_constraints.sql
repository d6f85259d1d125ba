-- Rows breaking each declared table rule; NULL passes a value rule, every row of a repeated key fails.
SELECT table_name, rule_name, failures, failures = 0 AS passed FROM (
SELECT 'transactions' AS table_name, 'amount' AS rule_name, count(*) FILTER (WHERE amount <= 0) AS failures FROM transactions
UNION ALL SELECT 'transactions', 'direction', count(*) FILTER (WHERE direction NOT IN ('debit', 'credit')) FROM transactions
UNION ALL SELECT 'budgets', 'limit_amount', count(*) FILTER (WHERE limit_amount <= 0) FROM budgets
UNION ALL SELECT 'users', 'age_band', count(*) FILTER (WHERE age_band NOT IN ('18-25', '26-35', '36-45', '46-55', '56+')) FROM users
UNION ALL SELECT 'users', 'income_band', count(*) FILTER (WHERE income_band NOT IN ('low', 'mid', 'high')) FROM users
UNION ALL SELECT 'categories', 'kind', count(*) FILTER (WHERE kind NOT IN ('expense', 'income')) FROM categories
UNION ALL SELECT 'accounts', 'account_type', count(*) FILTER (WHERE account_type NOT IN ('checking', 'savings', 'credit_card', 'investment')) FROM accounts
UNION ALL SELECT 'holdings', 'asset_class', count(*) FILTER (WHERE asset_class NOT IN ('equity', 'etf', 'crypto', 'bond', 'cash')) FROM holdings
UNION ALL SELECT 'insights', 'insight_type', count(*) FILTER (WHERE insight_type NOT IN ('monthly', 'anomaly', 'recommendation')) FROM insights
UNION ALL SELECT 'budgets', 'user_id,category_id,period_month', coalesce(sum(n), 0)
    FROM (SELECT count(*) AS n FROM budgets GROUP BY user_id, category_id, period_month HAVING count(*) > 1)
UNION ALL SELECT 'account_balances', 'account_id,as_of_date', coalesce(sum(n), 0)
    FROM (SELECT count(*) AS n FROM account_balances GROUP BY account_id, as_of_date HAVING count(*) > 1)
)
