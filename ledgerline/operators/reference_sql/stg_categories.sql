-- Staging view of categories: columns passed through unchanged.
SELECT category_id, name AS category_name, parent_category_id, kind FROM categories
