-- One row per printing that is kept when equal card, language and variant make one printing.
WITH kinds AS (
  SELECT *, first_value(id) OVER (PARTITION BY card_id, language, variant ORDER BY created_at, id) AS kept FROM card_printing),
folded AS (
  SELECT kept, count(*) - 1 AS merged,
         first(image_url ORDER BY created_at, id) FILTER (image_url IS NOT NULL) AS image_url,
         first(rarity ORDER BY created_at, id) FILTER (rarity IS NOT NULL) AS rarity,
         first(oja_id ORDER BY created_at, id) FILTER (oja_id IS NOT NULL) AS oja_id,
         first(collectr_id ORDER BY created_at, id) FILTER (collectr_id IS NOT NULL) AS collectr_id,
         first(tcgplayer_id ORDER BY created_at, id) FILTER (tcgplayer_id IS NOT NULL) AS tcgplayer_id,
         first(cardmarket_id ORDER BY created_at, id) FILTER (cardmarket_id IS NOT NULL) AS cardmarket_id
  FROM kinds GROUP BY kept)
SELECT kept AS printing_id, merged,
       (SELECT count(*) FROM collection_item i JOIN kinds k ON i.printing_id = k.id WHERE k.kept = folded.kept) AS holdings,
       (SELECT count(*) FROM card_image i JOIN kinds k ON i.printing_id = k.id WHERE k.kept = folded.kept) AS images,
       (SELECT count(DISTINCT i.id) FROM price_point i JOIN kinds k ON i.printing_id = k.id WHERE k.kept = folded.kept) AS prices,
       image_url, rarity, oja_id, collectr_id, tcgplayer_id, cardmarket_id
FROM folded
