-- Cross-source reference of every catalog item and every listing.
SELECT run_id, 'catalog' AS origin, page AS page_or_batch, CAST(pos AS VARCHAR) AS pos_key,
  CASE WHEN item.markets.tcgplayer.id IS NOT NULL AND item.markets.tcgplayer.id NOT IN ('', '0')
       THEN 'tcgplayer:' || item.markets.tcgplayer.id
       WHEN item._id IS NOT NULL AND item._id <> '' THEN 'apitcg:' || item._id END AS source_ref
FROM (SELECT run_id, page, generate_subscripts(data, 1) - 1 AS pos, unnest(data) AS item FROM catalog_page)
UNION ALL
SELECT run_id, 'listing', batch_no, code || '|' || CAST(pos AS VARCHAR),
  CASE WHEN p.id IS NOT NULL AND p.id <> '' THEN 'pricecharting:' || p.id END
FROM (SELECT run_id, batch_no, code, generate_subscripts(products, 1) - 1 AS pos, unnest(products) AS p FROM price_response)
