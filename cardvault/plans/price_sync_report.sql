-- One report row per landed batch: codes, matched listings, prices, errors, JP card-route listings.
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
  FROM r WHERE route IS NOT NULL),
per_batch AS (
  SELECT run_id, batch_no, CAST(count(*) AS INTEGER) AS processed,
         CAST(count(*) FILTER (WHERE error IS NOT NULL) AS INTEGER) AS errors,
         substr(arg_max(error, (fetched_at, code)) FILTER (WHERE error IS NOT NULL), 1, 200) AS last_error
  FROM price_response GROUP BY run_id, batch_no),
matched AS (SELECT run_id, batch_no, CAST(count(*) AS INTEGER) AS products FROM m GROUP BY run_id, batch_no),
jp AS (SELECT run_id, batch_no, CAST(count(*) FILTER (WHERE language = 'JP' AND route = 'card') AS INTEGER) AS jp_created
       FROM resolved GROUP BY run_id, batch_no),
priced AS (
  SELECT run_id, batch_no, CAST(count(*) AS INTEGER) AS prices FROM (
    SELECT run_id, batch_no, unnest([p."loose-price", p."manual-only-price", p."graded-price", p."box-only-price",
                                     p."bgs-10-price", p."condition-17-price", p."condition-18-price"]) AS v
    FROM resolved) WHERE TRY_CAST(v AS DECIMAL(30,6)) > 0 GROUP BY run_id, batch_no)
SELECT b.run_id, b.batch_no, b.processed, coalesce(m.products, 0) AS products, coalesce(p.prices, 0) AS prices,
       b.errors, coalesce(j.jp_created, 0) AS jp_created, b.last_error
FROM per_batch b
LEFT JOIN matched m ON m.run_id = b.run_id AND m.batch_no = b.batch_no
LEFT JOIN priced p ON p.run_id = b.run_id AND p.batch_no = b.batch_no
LEFT JOIN jp j ON j.run_id = b.run_id AND j.batch_no = b.batch_no
