-- Prices and images pointing at both a printing and a product, or at neither.
SELECT DISTINCT * FROM (
SELECT 'price_point' AS table_name, CASE WHEN printing_id IS NOT NULL THEN 'both_targets' ELSE 'no_target' END AS rule, id AS row_key
FROM price_point WHERE (printing_id IS NOT NULL AND product_id IS NOT NULL) OR (printing_id IS NULL AND product_id IS NULL)
UNION ALL
SELECT 'card_image', CASE WHEN printing_id IS NOT NULL THEN 'both_targets' ELSE 'no_target' END, id
FROM card_image WHERE (printing_id IS NOT NULL AND product_id IS NOT NULL) OR (printing_id IS NULL AND product_id IS NULL)
)
