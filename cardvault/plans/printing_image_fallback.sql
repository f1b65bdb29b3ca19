-- Every printing's own image, else the earliest-created sibling printing's image.
WITH firsts AS (
  SELECT card_id, image_url AS sibling_url FROM (
    SELECT card_id, image_url,
           row_number() OVER (PARTITION BY card_id ORDER BY created_at, id) AS rn
    FROM card_printing WHERE image_url IS NOT NULL) WHERE rn = 1)
SELECT cp.id AS printing_id, cp.card_id, coalesce(cp.image_url, f.sibling_url) AS image_url,
       CASE WHEN cp.image_url IS NOT NULL THEN 'own' WHEN f.sibling_url IS NOT NULL THEN 'sibling'
            ELSE 'none' END AS image_from
FROM card_printing cp LEFT JOIN firsts f ON f.card_id = cp.card_id
