-- Staging view of users: columns passed through unchanged.
SELECT user_id, full_name, email, country, age_band, income_band, employment_status, signup_date, created_at FROM users
