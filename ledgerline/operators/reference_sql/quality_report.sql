-- The 31 declared source checks with their failure counts.
WITH r(table_name, check_name, column_name, failures) AS (
    SELECT 'users', 'not_null', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM users
    UNION ALL SELECT 'users', 'unique', 'user_id', (SELECT count(*) FROM (SELECT user_id FROM users WHERE user_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'users', 'not_null', 'email', count(*) FILTER (WHERE email IS NULL) FROM users
    UNION ALL SELECT 'users', 'unique', 'email', (SELECT count(*) FROM (SELECT email FROM users WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'users', 'accepted_values', 'income_band', count(DISTINCT income_band) FILTER (WHERE income_band NOT IN ('low', 'mid', 'high')) FROM users
    UNION ALL SELECT 'accounts', 'not_null', 'account_id', count(*) FILTER (WHERE account_id IS NULL) FROM accounts
    UNION ALL SELECT 'accounts', 'unique', 'account_id', (SELECT count(*) FROM (SELECT account_id FROM accounts WHERE account_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'accounts', 'not_null', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM accounts
    UNION ALL SELECT 'accounts', 'relationships', 'user_id', count(*) FROM accounts c WHERE c.user_id IS NOT NULL AND c.user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
    UNION ALL SELECT 'accounts', 'accepted_values', 'account_type', count(DISTINCT account_type) FILTER (WHERE account_type NOT IN ('checking', 'savings', 'credit_card', 'investment')) FROM accounts
    UNION ALL SELECT 'categories', 'not_null', 'category_id', count(*) FILTER (WHERE category_id IS NULL) FROM categories
    UNION ALL SELECT 'categories', 'unique', 'category_id', (SELECT count(*) FROM (SELECT category_id FROM categories WHERE category_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'categories', 'accepted_values', 'kind', count(DISTINCT kind) FILTER (WHERE kind NOT IN ('expense', 'income')) FROM categories
    UNION ALL SELECT 'merchants', 'not_null', 'merchant_id', count(*) FILTER (WHERE merchant_id IS NULL) FROM merchants
    UNION ALL SELECT 'merchants', 'unique', 'merchant_id', (SELECT count(*) FROM (SELECT merchant_id FROM merchants WHERE merchant_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'merchants', 'relationships', 'default_category_id', count(*) FROM merchants c WHERE c.default_category_id IS NOT NULL AND c.default_category_id NOT IN (SELECT category_id FROM categories WHERE category_id IS NOT NULL)
    UNION ALL SELECT 'transactions', 'not_null', 'transaction_id', count(*) FILTER (WHERE transaction_id IS NULL) FROM transactions
    UNION ALL SELECT 'transactions', 'unique', 'transaction_id', (SELECT count(*) FROM (SELECT transaction_id FROM transactions WHERE transaction_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'transactions', 'not_null', 'account_id', count(*) FILTER (WHERE account_id IS NULL) FROM transactions
    UNION ALL SELECT 'transactions', 'relationships', 'account_id', count(*) FROM transactions c WHERE c.account_id IS NOT NULL AND c.account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)
    UNION ALL SELECT 'transactions', 'not_null', 'category_id', count(*) FILTER (WHERE category_id IS NULL) FROM transactions
    UNION ALL SELECT 'transactions', 'relationships', 'category_id', count(*) FROM transactions c WHERE c.category_id IS NOT NULL AND c.category_id NOT IN (SELECT category_id FROM categories WHERE category_id IS NOT NULL)
    UNION ALL SELECT 'transactions', 'accepted_values', 'direction', count(DISTINCT direction) FILTER (WHERE direction NOT IN ('debit', 'credit')) FROM transactions
    UNION ALL SELECT 'budgets', 'not_null', 'budget_id', count(*) FILTER (WHERE budget_id IS NULL) FROM budgets
    UNION ALL SELECT 'budgets', 'unique', 'budget_id', (SELECT count(*) FROM (SELECT budget_id FROM budgets WHERE budget_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'budgets', 'relationships', 'user_id', count(*) FROM budgets c WHERE c.user_id IS NOT NULL AND c.user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
    UNION ALL SELECT 'account_balances', 'not_null', 'account_id', count(*) FILTER (WHERE account_id IS NULL) FROM account_balances
    UNION ALL SELECT 'account_balances', 'relationships', 'account_id', count(*) FROM account_balances c WHERE c.account_id IS NOT NULL AND c.account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)
    UNION ALL SELECT 'holdings', 'not_null', 'holding_id', count(*) FILTER (WHERE holding_id IS NULL) FROM holdings
    UNION ALL SELECT 'holdings', 'unique', 'holding_id', (SELECT count(*) FROM (SELECT holding_id FROM holdings WHERE holding_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'holdings', 'relationships', 'account_id', count(*) FROM holdings c WHERE c.account_id IS NOT NULL AND c.account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)
)
SELECT table_name, check_name, column_name, failures, failures = 0 AS passed FROM r
