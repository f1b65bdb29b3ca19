-- Matched listings of successful searches routed to a printing by marketplace id, or to the searched card.
WITH l AS (
  SELECT run_id, batch_no, code, error, fetched_at, CAST(generate_subscripts(products, 1) - 1 AS INTEGER) AS pos,
         unnest(products) AS p FROM price_response),
m AS (
  SELECT run_id, batch_no, code, error, fetched_at, pos, p.id AS listing_id,
         CASE WHEN contains(lower(p."console-name"), 'japanese') THEN 'JP' ELSE 'EN' END AS language,
         CASE WHEN p."tcg-id" IS NULL OR p."tcg-id" IN ('', '0') THEN NULL ELSE p."tcg-id" END AS tcg,
         p AS p
  FROM l WHERE regexp_matches(coalesce(p."product-name", ''), regexp_escape(code) || '([^A-Za-z0-9]|$)')),
tcg AS (SELECT tcgplayer_id, max(id) AS pid, arg_max(card_id, id) AS pcard FROM card_printing
        WHERE tcgplayer_id IS NOT NULL GROUP BY tcgplayer_id),
cards AS (SELECT number, min(id) AS cid FROM card WHERE number IS NOT NULL GROUP BY number),
r AS (
  SELECT m.*, CASE WHEN m.language = 'EN' AND t.pid IS NOT NULL THEN 'tcgplayer'
                   WHEN c.cid IS NOT NULL AND m.listing_id IS NOT NULL AND m.listing_id <> '' THEN 'card' END AS route,
         t.pid, t.pcard, c.cid
  FROM m LEFT JOIN tcg t ON t.tcgplayer_id = m.tcg LEFT JOIN cards c ON c.number = m.code
  WHERE m.error IS NULL),
resolved AS (
  SELECT run_id, batch_no, code, pos, route, CASE WHEN route = 'tcgplayer' THEN pid END AS printing_id,
         CASE WHEN route = 'tcgplayer' THEN pcard ELSE cid END AS card_id, language,
         CASE WHEN route = 'card' THEN 'pricecharting:' || listing_id END AS source_ref, p, fetched_at
  FROM r WHERE route IS NOT NULL)
SELECT run_id, batch_no, code, pos, route, printing_id, card_id, language, source_ref FROM resolved
