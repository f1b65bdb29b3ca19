-- (provider, external id) pairs held by two or more printing or product rows.
WITH rows_ AS (
  SELECT 'printing' AS kind, id, oja_id, collectr_id, tcgplayer_id, cardmarket_id, external_ids FROM card_printing
  UNION ALL
  SELECT 'product', id, oja_id, collectr_id, tcgplayer_id, cardmarket_id, external_ids FROM product),
pairs AS (
  SELECT kind, id, 'oja' AS provider, oja_id AS external_id FROM rows_
  UNION ALL SELECT kind, id, 'collectr', collectr_id FROM rows_
  UNION ALL SELECT kind, id, 'tcgplayer', tcgplayer_id FROM rows_
  UNION ALL SELECT kind, id, 'cardmarket', cardmarket_id FROM rows_
  UNION ALL SELECT kind, id, unnest(map_keys(external_ids)), unnest(map_values(external_ids)) FROM rows_),
uniq AS (SELECT DISTINCT * FROM pairs WHERE external_id IS NOT NULL AND external_id NOT IN ('', '0'))
SELECT provider, external_id, count(*) FILTER (WHERE kind = 'printing') AS n_printings,
       count(*) FILTER (WHERE kind = 'product') AS n_products
FROM uniq GROUP BY provider, external_id HAVING count(*) >= 2
