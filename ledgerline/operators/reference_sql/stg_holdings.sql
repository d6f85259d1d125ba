-- Staging view of holdings: columns passed through unchanged.
SELECT holding_id, account_id, symbol, asset_class, quantity, cost_basis, market_value, as_of_date FROM holdings
