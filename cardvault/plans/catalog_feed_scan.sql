-- One row per catalog item of every landed page, fields copied as text.
SELECT run_id, kind, page, status, fetched_at, pos, item._id AS item_id, item.code, item.name, item.sealed_type,
       item."set".code AS set_code, item."set".name AS set_name, item."set".release_date AS set_release_date,
       item.attributes.CardType AS card_type, item.attributes.Rarity AS rarity,
       item.images[1].large AS image_large, item.images[1].medium AS image_medium,
       item.markets.tcgplayer.id AS tcgplayer_id, item.markets.tcgplayer.prices.market AS market_price
FROM (SELECT run_id, kind, page, status, fetched_at, CAST(generate_subscripts(data, 1) - 1 AS INTEGER) AS pos,
             unnest(data) AS item FROM catalog_page)
