-- Users without the audit time.
SELECT user_id, full_name, email, country, age_band, income_band, employment_status, signup_date FROM users
