-- Transactions with their UTC day and month, repeats kept.
SELECT transaction_id, account_id, category_id, merchant_id, txn_ts,
       CAST(timezone('UTC', txn_ts) AS DATE) AS txn_date,
       CAST(date_trunc('month', timezone('UTC', txn_ts)) AS DATE) AS txn_month,
       direction, amount, currency, description
FROM transactions
