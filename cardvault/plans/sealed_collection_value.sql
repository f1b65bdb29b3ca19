-- Each sealed holding valued from its product's newest raw EN USD price.
WITH newest AS (
  SELECT product_id, price FROM (
    SELECT product_id, price, row_number() OVER (PARTITION BY product_id ORDER BY captured_at DESC, id DESC) AS rn
    FROM price_point
    WHERE product_id IS NOT NULL AND market = 'EN' AND grading_company IS NULL AND currency = 'USD') WHERE rn = 1)
SELECT cpi.id AS item_id, cpi.product_id, cpi.quantity, n.price AS unit_price,
       CAST(round(n.price * cpi.quantity * 0.92, 2) AS DECIMAL(12,2)) AS value_eur
FROM collection_product_item cpi
LEFT JOIN newest n ON n.product_id = cpi.product_id
WHERE cpi.product_id IN (SELECT id FROM product)
