-- Staging view of budgets: columns passed through unchanged.
SELECT budget_id, user_id, category_id, period_month, limit_amount, currency FROM budgets
