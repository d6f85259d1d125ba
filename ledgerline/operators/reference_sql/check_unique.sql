-- Transaction ids held by more than one row.
SELECT transaction_id AS value, count(*) AS n_records FROM transactions
WHERE transaction_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
