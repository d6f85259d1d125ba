-- Balance snapshots with their month.
SELECT account_id, as_of_date, CAST(date_trunc('month', as_of_date) AS DATE) AS balance_month, balance FROM account_balances
