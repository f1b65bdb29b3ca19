-- Missing required values, values outside their declared lists, and quantities of zero or less.
SELECT DISTINCT * FROM (
SELECT 'card_set' AS table_name, 'null:code' AS rule, id AS row_key FROM card_set WHERE code IS NULL
UNION ALL
SELECT 'card_set' AS table_name, 'null:name' AS rule, id AS row_key FROM card_set WHERE name IS NULL
UNION ALL
SELECT 'card_set_availability' AS table_name, 'null:set_id' AS rule, concat_ws('|', set_id, language) AS row_key FROM card_set_availability WHERE set_id IS NULL
UNION ALL
SELECT 'card_set_availability' AS table_name, 'null:language' AS rule, concat_ws('|', set_id, language) AS row_key FROM card_set_availability WHERE language IS NULL
UNION ALL
SELECT 'card_set_availability', 'enum:language', concat_ws('|', set_id, language) FROM card_set_availability WHERE language IS NOT NULL AND language NOT IN ('JP','EN','FR','CN')
UNION ALL
SELECT 'card' AS table_name, 'null:set_id' AS rule, id AS row_key FROM card WHERE set_id IS NULL
UNION ALL
SELECT 'card' AS table_name, 'null:number' AS rule, id AS row_key FROM card WHERE number IS NULL
UNION ALL
SELECT 'card' AS table_name, 'null:name' AS rule, id AS row_key FROM card WHERE name IS NULL
UNION ALL
SELECT 'card', 'enum:category', id FROM card WHERE category IS NOT NULL AND category NOT IN ('LEADER','CHARACTER','EVENT','STAGE','DON')
UNION ALL
SELECT 'card_printing' AS table_name, 'null:card_id' AS rule, id AS row_key FROM card_printing WHERE card_id IS NULL
UNION ALL
SELECT 'card_printing' AS table_name, 'null:language' AS rule, id AS row_key FROM card_printing WHERE language IS NULL
UNION ALL
SELECT 'card_printing' AS table_name, 'null:variant' AS rule, id AS row_key FROM card_printing WHERE variant IS NULL
UNION ALL
SELECT 'card_printing' AS table_name, 'null:is_exclusive' AS rule, id AS row_key FROM card_printing WHERE is_exclusive IS NULL
UNION ALL
SELECT 'card_printing' AS table_name, 'null:external_ids' AS rule, id AS row_key FROM card_printing WHERE external_ids IS NULL
UNION ALL
SELECT 'card_printing' AS table_name, 'null:origin' AS rule, id AS row_key FROM card_printing WHERE origin IS NULL
UNION ALL
SELECT 'card_printing', 'enum:language', id FROM card_printing WHERE language IS NOT NULL AND language NOT IN ('JP','EN','FR','CN')
UNION ALL
SELECT 'card_printing', 'enum:origin', id FROM card_printing WHERE origin IS NOT NULL AND origin NOT IN ('STANDARD','PROMO','TOURNAMENT','BATTLE_EVENT','PREMIUM_COLLECTION','MAGAZINE','PRODUCT_EXCLUSIVE','OTHER')
UNION ALL
SELECT 'product' AS table_name, 'null:language' AS rule, id AS row_key FROM product WHERE language IS NULL
UNION ALL
SELECT 'product' AS table_name, 'null:product_type' AS rule, id AS row_key FROM product WHERE product_type IS NULL
UNION ALL
SELECT 'product' AS table_name, 'null:name' AS rule, id AS row_key FROM product WHERE name IS NULL
UNION ALL
SELECT 'product' AS table_name, 'null:is_exclusive' AS rule, id AS row_key FROM product WHERE is_exclusive IS NULL
UNION ALL
SELECT 'product' AS table_name, 'null:external_ids' AS rule, id AS row_key FROM product WHERE external_ids IS NULL
UNION ALL
SELECT 'product', 'enum:language', id FROM product WHERE language IS NOT NULL AND language NOT IN ('JP','EN','FR','CN')
UNION ALL
SELECT 'product', 'enum:product_type', id FROM product WHERE product_type IS NOT NULL AND product_type NOT IN ('BOOSTER_BOX','BOOSTER_PACK','STARTER_DECK','PREMIUM_BOOSTER','CARD_COLLECTION_SET','GIFT_COLLECTION','ULTRA_DECK','DOUBLE_PACK_SET','PROMO_PACK','CASE','OTHER')
UNION ALL
SELECT 'price_point' AS table_name, 'null:market' AS rule, id AS row_key FROM price_point WHERE market IS NULL
UNION ALL
SELECT 'price_point' AS table_name, 'null:source' AS rule, id AS row_key FROM price_point WHERE source IS NULL
UNION ALL
SELECT 'price_point' AS table_name, 'null:price' AS rule, id AS row_key FROM price_point WHERE price IS NULL
UNION ALL
SELECT 'price_point' AS table_name, 'null:currency' AS rule, id AS row_key FROM price_point WHERE currency IS NULL
UNION ALL
SELECT 'price_point', 'enum:market', id FROM price_point WHERE market IS NOT NULL AND market NOT IN ('JP','EN','FR','CN')
UNION ALL
SELECT 'price_point', 'enum:source', id FROM price_point WHERE source IS NOT NULL AND source NOT IN ('OJA','COLLECTR','PSA','BECKETT','TCGPLAYER','CARDMARKET','MANUAL','SCAN','OTHER','PRICECHARTING')
UNION ALL
SELECT 'price_point', 'enum:grading_company', id FROM price_point WHERE grading_company IS NOT NULL AND grading_company NOT IN ('PSA','BGS','CGC','SGC','ARS','OTHER')
UNION ALL
SELECT 'collection_item' AS table_name, 'null:printing_id' AS rule, id AS row_key FROM collection_item WHERE printing_id IS NULL
UNION ALL
SELECT 'collection_item' AS table_name, 'null:quantity' AS rule, id AS row_key FROM collection_item WHERE quantity IS NULL
UNION ALL
SELECT 'collection_item' AS table_name, 'null:is_graded' AS rule, id AS row_key FROM collection_item WHERE is_graded IS NULL
UNION ALL
SELECT 'collection_item', 'enum:condition', id FROM collection_item WHERE condition IS NOT NULL AND condition NOT IN ('MINT','NEAR_MINT','EXCELLENT','GOOD','LIGHT_PLAYED','PLAYED','POOR')
UNION ALL
SELECT 'collection_item', 'enum:grading_company', id FROM collection_item WHERE grading_company IS NOT NULL AND grading_company NOT IN ('PSA','BGS','CGC','SGC','ARS','OTHER')
UNION ALL
SELECT 'collection_item', 'enum:source_app', id FROM collection_item WHERE source_app IS NOT NULL AND source_app NOT IN ('OJA','COLLECTR','PSA','BECKETT','TCGPLAYER','CARDMARKET','MANUAL','SCAN','OTHER','PRICECHARTING')
UNION ALL
SELECT 'collection_item', 'quantity', id FROM collection_item WHERE quantity <= 0
UNION ALL
SELECT 'collection_product_item' AS table_name, 'null:product_id' AS rule, id AS row_key FROM collection_product_item WHERE product_id IS NULL
UNION ALL
SELECT 'collection_product_item' AS table_name, 'null:quantity' AS rule, id AS row_key FROM collection_product_item WHERE quantity IS NULL
UNION ALL
SELECT 'collection_product_item' AS table_name, 'null:condition' AS rule, id AS row_key FROM collection_product_item WHERE condition IS NULL
UNION ALL
SELECT 'collection_product_item', 'enum:condition', id FROM collection_product_item WHERE condition IS NOT NULL AND condition NOT IN ('SEALED','OPENED','DAMAGED_BOX','LOOSE')
UNION ALL
SELECT 'collection_product_item', 'enum:source_app', id FROM collection_product_item WHERE source_app IS NOT NULL AND source_app NOT IN ('OJA','COLLECTR','PSA','BECKETT','TCGPLAYER','CARDMARKET','MANUAL','SCAN','OTHER','PRICECHARTING')
UNION ALL
SELECT 'collection_product_item', 'quantity', id FROM collection_product_item WHERE quantity <= 0
UNION ALL
SELECT 'card_image' AS table_name, 'null:url' AS rule, id AS row_key FROM card_image WHERE url IS NULL
UNION ALL
SELECT 'card_image' AS table_name, 'null:is_primary' AS rule, id AS row_key FROM card_image WHERE is_primary IS NULL
)
