-- Key values held by two or more rows; keys with a null part are skipped.
SELECT 'card_set' AS table_name, 'id' AS rule, CAST(id AS VARCHAR) AS row_key, count(*) AS n FROM card_set WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'card_set' AS table_name, 'code' AS rule, CAST(code AS VARCHAR) AS row_key, count(*) AS n FROM card_set WHERE code IS NOT NULL GROUP BY code HAVING count(*) > 1
UNION ALL
SELECT 'card_set_availability' AS table_name, 'set_id+language' AS rule, CAST(set_id AS VARCHAR) || '|' || CAST(language AS VARCHAR) AS row_key, count(*) AS n FROM card_set_availability WHERE set_id IS NOT NULL AND language IS NOT NULL GROUP BY set_id, language HAVING count(*) > 1
UNION ALL
SELECT 'card' AS table_name, 'id' AS rule, CAST(id AS VARCHAR) AS row_key, count(*) AS n FROM card WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'card' AS table_name, 'number' AS rule, CAST(number AS VARCHAR) AS row_key, count(*) AS n FROM card WHERE number IS NOT NULL GROUP BY number HAVING count(*) > 1
UNION ALL
SELECT 'card' AS table_name, 'set_id+number' AS rule, CAST(set_id AS VARCHAR) || '|' || CAST(number AS VARCHAR) AS row_key, count(*) AS n FROM card WHERE set_id IS NOT NULL AND number IS NOT NULL GROUP BY set_id, number HAVING count(*) > 1
UNION ALL
SELECT 'card_printing' AS table_name, 'id' AS rule, CAST(id AS VARCHAR) AS row_key, count(*) AS n FROM card_printing WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'card_printing' AS table_name, 'card_id+language+variant' AS rule, CAST(card_id AS VARCHAR) || '|' || CAST(language AS VARCHAR) || '|' || CAST(variant AS VARCHAR) AS row_key, count(*) AS n FROM card_printing WHERE card_id IS NOT NULL AND language IS NOT NULL AND variant IS NOT NULL GROUP BY card_id, language, variant HAVING count(*) > 1
UNION ALL
SELECT 'card_printing' AS table_name, 'source_ref' AS rule, CAST(source_ref AS VARCHAR) AS row_key, count(*) AS n FROM card_printing WHERE source_ref IS NOT NULL GROUP BY source_ref HAVING count(*) > 1
UNION ALL
SELECT 'product' AS table_name, 'id' AS rule, CAST(id AS VARCHAR) AS row_key, count(*) AS n FROM product WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'product' AS table_name, 'language+product_type+name' AS rule, CAST(language AS VARCHAR) || '|' || CAST(product_type AS VARCHAR) || '|' || CAST(name AS VARCHAR) AS row_key, count(*) AS n FROM product WHERE language IS NOT NULL AND product_type IS NOT NULL AND name IS NOT NULL GROUP BY language, product_type, name HAVING count(*) > 1
UNION ALL
SELECT 'price_point' AS table_name, 'id' AS rule, CAST(id AS VARCHAR) AS row_key, count(*) AS n FROM price_point WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'collection_item' AS table_name, 'id' AS rule, CAST(id AS VARCHAR) AS row_key, count(*) AS n FROM collection_item WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'collection_item' AS table_name, 'grading_company+cert_number' AS rule, CAST(grading_company AS VARCHAR) || '|' || CAST(cert_number AS VARCHAR) AS row_key, count(*) AS n FROM collection_item WHERE grading_company IS NOT NULL AND cert_number IS NOT NULL GROUP BY grading_company, cert_number HAVING count(*) > 1
UNION ALL
SELECT 'collection_product_item' AS table_name, 'id' AS rule, CAST(id AS VARCHAR) AS row_key, count(*) AS n FROM collection_product_item WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'card_image' AS table_name, 'id' AS rule, CAST(id AS VARCHAR) AS row_key, count(*) AS n FROM card_image WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
