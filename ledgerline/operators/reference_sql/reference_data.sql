-- Leaf categories with the ascending distinct ids of merchants that default to them.
SELECT c.category_id, c.name AS category_name, c.kind,
       coalesce(list(DISTINCT m.merchant_id ORDER BY m.merchant_id) FILTER (WHERE m.merchant_id IS NOT NULL), []) AS merchant_ids
FROM categories c LEFT JOIN merchants m ON m.default_category_id = c.category_id
WHERE c.parent_category_id IS NOT NULL
GROUP BY c.category_id, c.name, c.kind
