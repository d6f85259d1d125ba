-- Insights without a period month.
SELECT * FROM insights WHERE period_month IS NULL
