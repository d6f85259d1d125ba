-- Repeated (transaction_id, txn_ts) pairs.
SELECT transaction_id, txn_ts, count(*) AS n_records FROM transactions GROUP BY 1, 2 HAVING count(*) > 1
