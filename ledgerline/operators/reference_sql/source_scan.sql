-- Every transaction row under the declared schema, repeats included.
SELECT transaction_id, account_id, txn_ts, amount, direction, category_id, merchant_id, description, currency FROM transactions
