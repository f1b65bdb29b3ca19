-- Every card holding with its printing, card and set.
SELECT ci.id AS item_id, ci.quantity, ci.condition, ci.is_graded, ci.grading_company, ci.cert_number, ci.grade,
       ci.acquired_price, ci.acquired_currency, cp.id AS printing_id, cp.language, cp.rarity, cp.variant,
       cp.is_exclusive, cp.image_url, c.number AS card_number, c.name AS card_name, c.category, c.colors,
       s.code AS set_code, s.name AS set_name
FROM collection_item ci
JOIN card_printing cp ON cp.id = ci.printing_id
JOIN card c ON c.id = cp.card_id
JOIN card_set s ON s.id = c.set_id
