-- Directions outside debit and credit.
SELECT direction AS value, count(*) AS n_records FROM transactions
WHERE direction IS NOT NULL AND direction NOT IN ('debit', 'credit') GROUP BY 1
