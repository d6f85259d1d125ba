-- Staging view of accounts: columns passed through unchanged.
SELECT account_id, user_id, account_type, institution, currency, opened_at, is_active FROM accounts
