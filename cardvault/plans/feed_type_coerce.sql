-- Typed date, price, category and rarity of every valid staged catalog row, with its reject reason.
WITH items AS (
  SELECT * FROM (SELECT run_id, kind, page, status, CAST(generate_subscripts(data, 1) - 1 AS INTEGER) AS pos,
                        unnest(data) AS item FROM catalog_page) WHERE status = 200),
staged AS (
  SELECT run_id, kind, page, pos,
    coalesce(item."set".release_date, '') AS rd,
    nullif(regexp_replace(coalesce(item.markets.tcgplayer.prices.market, ''),
                          '^[\s\x{0B}\p{Z}\x{FEFF}]+|[\s\x{0B}\p{Z}\x{FEFF}]+$', '', 'g'), '') AS pt,
    CASE WHEN kind = 'card' THEN coalesce(CASE item.attributes.CardType WHEN 'Leader' THEN 'LEADER'
         WHEN 'Character' THEN 'CHARACTER' WHEN 'Event' THEN 'EVENT' WHEN 'Stage' THEN 'STAGE' END, '') END AS category,
    coalesce(item.attributes.Rarity, '') AS rarity,
    CASE WHEN item.markets.tcgplayer.id IS NULL OR item.markets.tcgplayer.id IN ('', '0') THEN NULL
         ELSE item.markets.tcgplayer.id END AS tcg,
    item._id AS iid, item.name AS raw_name, nullif(item.code, '') AS number
  FROM items),
valid AS (SELECT * FROM staged WHERE kind <> 'card' OR (number IS NOT NULL AND number <> '')),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(rd, '(?s)[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?') THEN TRY_CAST(substr(rd, 1, 10) AS DATE) END AS d,
    CASE WHEN regexp_full_match(pt, '-?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(round(TRY_CAST(pt AS DECIMAL(38,12)), 2) AS DECIMAL(12,2)) END AS p
  FROM valid)
SELECT run_id, page, pos, CASE WHEN rd <> '' THEN d END AS release_date, p AS price,
       nullif(category, '') AS category, nullif(rarity, '') AS rarity,
       CASE WHEN rd <> '' AND d IS NULL THEN 'bad_date'
            WHEN pt IS NOT NULL AND p IS NULL THEN 'bad_price'
            WHEN tcg IS NULL AND (iid IS NULL OR iid = '') THEN 'no_id'
            WHEN kind <> 'card' AND (raw_name IS NULL OR raw_name = '') THEN 'no_name' END AS reject_reason
FROM typed
