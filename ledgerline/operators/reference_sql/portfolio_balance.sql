-- Sum of position values per account and snapshot date.
WITH h AS (SELECT DISTINCT ON (holding_id) * FROM holdings ORDER BY holding_id)
SELECT account_id, as_of_date, sum(market_value) AS balance FROM h GROUP BY 1, 2
