-- Every sealed holding with its product and, when known, its set.
SELECT cpi.id AS item_id, cpi.quantity, cpi.condition, cpi.acquired_price, cpi.acquired_currency,
       p.id AS product_id, p.language, p.product_type, p.name AS product_name, p.is_exclusive, p.image_url,
       s.code AS set_code, s.name AS set_name
FROM collection_product_item cpi
JOIN product p ON p.id = cpi.product_id
LEFT JOIN card_set s ON s.id = p.set_id
