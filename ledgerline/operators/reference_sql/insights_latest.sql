-- The newest insight per (user, type, period month).
SELECT insight_id, user_id, insight_type, period_month, title, body, model, created_at
FROM insights
QUALIFY row_number() OVER (PARTITION BY user_id, insight_type, period_month ORDER BY created_at DESC, insight_id DESC) = 1
