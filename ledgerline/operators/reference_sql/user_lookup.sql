-- Distinct chat askers resolved against users.
SELECT q.user_id, u.full_name, u.income_band, u.user_id IS NOT NULL AS found
FROM (SELECT DISTINCT user_id FROM chat_questions) q LEFT JOIN users u ON u.user_id = q.user_id
