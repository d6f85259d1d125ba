-- Investment balances against position values, on dates either side has.
WITH inv AS (SELECT account_id FROM accounts WHERE account_type = 'investment'),
h AS (
    SELECT account_id, as_of_date, sum(market_value) AS holdings_value
    FROM (SELECT DISTINCT ON (holding_id) * FROM holdings ORDER BY holding_id)
    WHERE account_id IN (SELECT account_id FROM inv) GROUP BY 1, 2
),
b AS (SELECT account_id, as_of_date, balance AS reported_balance FROM account_balances WHERE account_id IN (SELECT account_id FROM inv))
SELECT coalesce(h.account_id, b.account_id) AS account_id, coalesce(h.as_of_date, b.as_of_date) AS as_of_date,
       h.holdings_value, b.reported_balance, b.reported_balance - h.holdings_value AS difference
FROM h FULL OUTER JOIN b ON h.account_id = b.account_id AND h.as_of_date = b.as_of_date
