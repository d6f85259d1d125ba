-- The category tree flattened by one level.
SELECT c.category_id, c.name AS category_name, c.kind,
       coalesce(c.parent_category_id, c.category_id) AS group_id, g.name AS group_name,
       c.parent_category_id IS NULL AS is_group
FROM categories c
LEFT JOIN categories g ON g.category_id = coalesce(c.parent_category_id, c.category_id)
