-- The insight log's eight columns.
SELECT insight_id, user_id, insight_type, period_month, title, body, model, created_at FROM insights
