-- The app's flat priced collection: OJA holdings with printing, card, set, image and three prices.
WITH firsts AS (
  SELECT card_id, image_url AS sibling_url FROM (
    SELECT card_id, image_url,
           row_number() OVER (PARTITION BY card_id ORDER BY created_at, id) AS rn
    FROM card_printing WHERE image_url IS NOT NULL) WHERE rn = 1),
slotted AS (
  SELECT printing_id, price, captured_at, id,
         CASE WHEN grading_company IS NULL AND market = 'JP' THEN 'jp'
              WHEN grading_company IS NULL AND market = 'EN' THEN 'en'
              WHEN grading_company = 'PSA' AND grade = 10.0 THEN 'psa10' END AS slot
  FROM price_point WHERE printing_id IS NOT NULL),
ranked AS (
  SELECT printing_id, slot, price,
         row_number() OVER (PARTITION BY printing_id, slot ORDER BY captured_at DESC, id DESC) AS rn
  FROM slotted WHERE slot IS NOT NULL),
refs AS (
  SELECT printing_id,
         max(price) FILTER (WHERE slot = 'jp') AS price_jp,
         max(price) FILTER (WHERE slot = 'en') AS price_en,
         max(price) FILTER (WHERE slot = 'psa10') AS price_psa10
  FROM ranked WHERE rn = 1 GROUP BY printing_id)
SELECT ci.id AS item_id, ci.quantity, ci.is_graded, ci.grading_company, ci.cert_number, ci.grade,
       cp.language, cp.variant, cp.variant_label, cp.origin, coalesce(cp.image_url, f.sibling_url) AS image_url,
       c.number AS card_number, c.name AS card_name, c.category, s.code AS set_code, s.name AS set_name,
       r.price_jp, r.price_en, r.price_psa10
FROM collection_item ci
JOIN card_printing cp ON cp.id = ci.printing_id
JOIN card c ON c.id = cp.card_id
JOIN card_set s ON s.id = c.set_id
LEFT JOIN firsts f ON f.card_id = cp.card_id
LEFT JOIN refs r ON r.printing_id = cp.id
WHERE ci.source_app = 'OJA'
