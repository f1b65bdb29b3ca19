-- Non-null references with no parent row of that id.
SELECT DISTINCT * FROM (
SELECT 'card_set_availability' AS table_name, 'set_id' AS rule, concat_ws('|', set_id, language) AS row_key FROM card_set_availability WHERE set_id IS NOT NULL AND set_id NOT IN (SELECT id FROM card_set WHERE id IS NOT NULL)
UNION ALL
SELECT 'card' AS table_name, 'set_id' AS rule, id AS row_key FROM card WHERE set_id IS NOT NULL AND set_id NOT IN (SELECT id FROM card_set WHERE id IS NOT NULL)
UNION ALL
SELECT 'card_printing' AS table_name, 'set_id' AS rule, id AS row_key FROM card_printing WHERE set_id IS NOT NULL AND set_id NOT IN (SELECT id FROM card_set WHERE id IS NOT NULL)
UNION ALL
SELECT 'product' AS table_name, 'set_id' AS rule, id AS row_key FROM product WHERE set_id IS NOT NULL AND set_id NOT IN (SELECT id FROM card_set WHERE id IS NOT NULL)
UNION ALL
SELECT 'card_printing' AS table_name, 'card_id' AS rule, id AS row_key FROM card_printing WHERE card_id IS NOT NULL AND card_id NOT IN (SELECT id FROM card WHERE id IS NOT NULL)
UNION ALL
SELECT 'collection_item' AS table_name, 'printing_id' AS rule, id AS row_key FROM collection_item WHERE printing_id IS NOT NULL AND printing_id NOT IN (SELECT id FROM card_printing WHERE id IS NOT NULL)
UNION ALL
SELECT 'price_point' AS table_name, 'printing_id' AS rule, id AS row_key FROM price_point WHERE printing_id IS NOT NULL AND printing_id NOT IN (SELECT id FROM card_printing WHERE id IS NOT NULL)
UNION ALL
SELECT 'card_image' AS table_name, 'printing_id' AS rule, id AS row_key FROM card_image WHERE printing_id IS NOT NULL AND printing_id NOT IN (SELECT id FROM card_printing WHERE id IS NOT NULL)
UNION ALL
SELECT 'collection_product_item' AS table_name, 'product_id' AS rule, id AS row_key FROM collection_product_item WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM product WHERE id IS NOT NULL)
UNION ALL
SELECT 'price_point' AS table_name, 'product_id' AS rule, id AS row_key FROM price_point WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM product WHERE id IS NOT NULL)
UNION ALL
SELECT 'card_image' AS table_name, 'product_id' AS rule, id AS row_key FROM card_image WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM product WHERE id IS NOT NULL)
)
