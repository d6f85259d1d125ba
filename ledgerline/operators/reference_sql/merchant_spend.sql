-- Debit spend per known merchant and UTC month, each transaction once.
WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM transactions ORDER BY transaction_id)
SELECT t.merchant_id, m.name AS merchant_name, m.default_category_id,
       CAST(date_trunc('month', timezone('UTC', t.txn_ts)) AS DATE) AS txn_month,
       sum(t.amount) AS total_spend, count(*) AS txn_count
FROM t JOIN merchants m ON m.merchant_id = t.merchant_id
WHERE lower(trim(t.direction)) = 'debit'
GROUP BY 1, 2, 3, 4
