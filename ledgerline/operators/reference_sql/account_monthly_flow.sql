-- Credits minus debits per account and UTC month.
WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM transactions ORDER BY transaction_id)
SELECT account_id, CAST(date_trunc('month', timezone('UTC', txn_ts)) AS DATE) AS month,
       sum(CASE lower(trim(direction)) WHEN 'credit' THEN amount WHEN 'debit' THEN -amount ELSE 0 END) AS flow
FROM t GROUP BY 1, 2
