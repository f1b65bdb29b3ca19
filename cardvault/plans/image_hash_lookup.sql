-- Each scan matched to catalog images by trimmed, lower-cased perceptual hash.
WITH norm AS (
  SELECT *, lower(regexp_replace(phash, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g')) AS h FROM card_image),
targets AS (
  SELECT DISTINCT h, 'printing' AS t_kind, printing_id AS t_id FROM norm
   WHERE coalesce(kind = 'scan', false) = false AND h IS NOT NULL AND printing_id IS NOT NULL
  UNION
  SELECT DISTINCT h, 'product', product_id FROM norm
   WHERE coalesce(kind = 'scan', false) = false AND h IS NOT NULL AND product_id IS NOT NULL),
per_hash AS (SELECT h, count(*) AS n, min(t_kind) AS k, arg_min(t_id, (t_kind, t_id)) AS t FROM targets GROUP BY h)
SELECT s.id AS scan_id, s.h AS phash, coalesce(p.n, 0) AS match_count,
       CASE WHEN p.n = 1 AND p.k = 'printing' THEN p.t END AS printing_id,
       CASE WHEN p.n = 1 AND p.k = 'product' THEN p.t END AS product_id,
       CASE WHEN p.n = 1 THEN 'matched' WHEN p.n > 1 THEN 'ambiguous' ELSE 'unmatched' END AS status
FROM norm s LEFT JOIN per_hash p ON p.h = s.h
WHERE s.kind = 'scan'
