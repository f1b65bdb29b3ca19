-- Final backfill prices of every touched printing: its latest touching batch's grade prices.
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
refs AS (SELECT source_ref, min(id) AS rid FROM card_printing WHERE source_ref IS NOT NULL GROUP BY source_ref),
batches AS (SELECT run_id, batch_no, min(fetched_at) AS started FROM price_response GROUP BY run_id, batch_no),
t AS (
  SELECT x.*, coalesce(x.printing_id, f.rid, x.source_ref) AS target, b.started
  FROM resolved x LEFT JOIN refs f ON f.source_ref = x.source_ref
  JOIN batches b ON b.run_id = x.run_id AND b.batch_no = x.batch_no),
last AS (SELECT target, max((started, run_id, batch_no)) AS last_batch FROM t GROUP BY target),
fresh AS (
  SELECT t.target, t.language, t.fetched_at, unnest([
      {'company': NULL, 'grade': NULL, 'v': p."loose-price"},
      {'company': 'PSA', 'grade': 10.0, 'v': p."manual-only-price"},
      {'company': 'PSA', 'grade': 9.0, 'v': p."graded-price"},
      {'company': 'PSA', 'grade': 9.5, 'v': p."box-only-price"},
      {'company': 'BGS', 'grade': 10.0, 'v': p."bgs-10-price"},
      {'company': 'CGC', 'grade': 10.0, 'v': p."condition-17-price"},
      {'company': 'SGC', 'grade': 10.0, 'v': p."condition-18-price"}]) AS g
  FROM t JOIN last l ON l.target = t.target AND l.last_batch = (t.started, t.run_id, t.batch_no))
SELECT target AS printing_ref, language AS market, CAST(g.company AS VARCHAR) AS grading_company,
       CAST(g.grade AS DECIMAL(3,1)) AS grade,
       CAST(round(TRY_CAST(g.v AS DECIMAL(30,6)) * 0.01, 2) AS DECIMAL(12,2)) AS price, 'USD' AS currency,
       fetched_at AS captured_at
FROM fresh WHERE TRY_CAST(g.v AS DECIMAL(30,6)) > 0
