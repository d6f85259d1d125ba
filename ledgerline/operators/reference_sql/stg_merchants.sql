-- Staging view of merchants: columns passed through unchanged.
SELECT merchant_id, name AS merchant_name, default_category_id FROM merchants
