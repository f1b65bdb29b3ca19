-- Every catalog item of a good page flattened into the staged columns.
WITH items AS (
  SELECT * FROM (SELECT run_id, kind, page, status, fetched_at, CAST(generate_subscripts(data, 1) - 1 AS INTEGER) AS pos,
                        unnest(data) AS item FROM catalog_page) WHERE status = 200),
s AS (
  SELECT run_id, kind, page, pos, fetched_at, item,
         coalesce(nullif(item."set".code, ''), 'MISC') AS set_code,
         list_filter(
           list_transform(regexp_extract_all(coalesce(item.name, ''), '\(([^)]+)\)', 1),
                          lambda x: regexp_replace(x, '^[\s\x{0B}\p{Z}\x{FEFF}]+|[\s\x{0B}\p{Z}\x{FEFF}]+$', '', 'g')),
           lambda x: NOT regexp_full_match(x, '[0-9]+'))[-1] AS variant_label,
         regexp_replace(regexp_replace(coalesce(item.name, ''), '[\s\x{0B}\p{Z}\x{FEFF}]*\([^)]*\)', '', 'g'),
                        '^[\s\x{0B}\p{Z}\x{FEFF}]+|[\s\x{0B}\p{Z}\x{FEFF}]+$', '', 'g') AS clean,
         CASE WHEN item.markets.tcgplayer.id IS NULL OR item.markets.tcgplayer.id IN ('', '0') THEN NULL
              ELSE item.markets.tcgplayer.id END AS tcg
  FROM items),
t AS (SELECT *, coalesce(nullif(item."set".name, ''), set_code) AS set_name FROM s)
SELECT run_id, kind, page, pos, fetched_at, set_code, set_name,
  coalesce(item."set".release_date, '') AS release_date,
  nullif(item.code, '') AS number,
  CASE WHEN kind = 'card' THEN coalesce(nullif(clean, ''), item.code) ELSE item.name END AS card_name,
  CASE WHEN kind = 'card' THEN coalesce(CASE item.attributes.CardType WHEN 'Leader' THEN 'LEADER'
       WHEN 'Character' THEN 'CHARACTER' WHEN 'Event' THEN 'EVENT' WHEN 'Stage' THEN 'STAGE' END, '') END AS category,
  coalesce(nullif(regexp_replace(regexp_replace(lower(variant_label), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g'), ''),
           'normal') AS variant,
  variant_label,
  coalesce(item.attributes.Rarity, '') AS rarity,
  CASE WHEN contains(lower(set_name), 'tournament') THEN 'TOURNAMENT'
       WHEN contains(lower(set_name), 'winner') OR contains(lower(set_name), 'battle') OR contains(lower(set_name), 'event')
         OR contains(lower(set_name), 'prize') OR contains(lower(set_name), 'champion') THEN 'BATTLE_EVENT'
       WHEN contains(set_code, 'PRB') OR contains(lower(set_name), 'premium') THEN 'PREMIUM_COLLECTION'
       WHEN contains(lower(set_name), 'magazine') OR contains(lower(set_name), 'jump') THEN 'MAGAZINE'
       WHEN contains(lower(set_name), 'pre-release') OR contains(lower(set_name), 'pre release')
         OR contains(lower(set_name), 'starter') OR contains(lower(set_name), 'deck') OR contains(lower(set_name), 'gift')
         OR contains(lower(set_name), ' tin') THEN 'PRODUCT_EXCLUSIVE'
       WHEN contains(lower(set_name), 'promo') OR set_code = 'OP-PR' THEN 'PROMO'
       ELSE 'STANDARD' END AS origin,
  coalesce(item.images[1].large, item.images[1].medium) AS image_url,
  tcg AS tcgplayer_id,
  CASE WHEN tcg IS NOT NULL THEN 'tcgplayer:' || tcg
       WHEN item._id IS NOT NULL AND item._id <> '' THEN 'apitcg:' || item._id END AS source_ref,
  item.markets.tcgplayer.prices.market AS price,
  CASE WHEN kind <> 'card' THEN coalesce(CASE item.sealed_type
       WHEN 'booster_box' THEN 'BOOSTER_BOX' WHEN 'booster_pack' THEN 'BOOSTER_PACK'
       WHEN 'starter_deck' THEN 'STARTER_DECK' WHEN 'structure_deck' THEN 'STARTER_DECK' WHEN 'theme_deck' THEN 'STARTER_DECK'
       WHEN 'collection_box' THEN 'CARD_COLLECTION_SET' WHEN 'tin' THEN 'CARD_COLLECTION_SET'
       WHEN 'bundle' THEN 'GIFT_COLLECTION' WHEN 'elite_trainer_box' THEN 'GIFT_COLLECTION'
       WHEN 'blister' THEN 'PROMO_PACK' WHEN 'prerelease_kit' THEN 'PROMO_PACK' END, 'OTHER') END AS product_type
FROM t
