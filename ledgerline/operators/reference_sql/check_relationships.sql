-- Transactions naming a missing account, one row per transaction row.
SELECT t.account_id FROM transactions t
WHERE t.account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = t.account_id)
