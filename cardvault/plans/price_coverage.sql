-- Per set and market: printings, printings with a price in that market, and with a raw price.
WITH markets(market) AS (VALUES ('JP'), ('EN'), ('FR'), ('CN')),
pp AS (
  SELECT cp.id AS printing_id, s.code AS set_code
  FROM card_printing cp JOIN card c ON c.id = cp.card_id JOIN card_set s ON s.id = c.set_id),
priced AS (
  SELECT printing_id, market, bool_or(grading_company IS NULL) AS raw
  FROM price_point WHERE printing_id IS NOT NULL GROUP BY printing_id, market)
SELECT s.code AS set_code, m.market,
  (SELECT count(*) FROM pp WHERE pp.set_code = s.code) AS printings,
  (SELECT count(*) FROM pp JOIN priced p ON p.printing_id = pp.printing_id AND p.market = m.market
    WHERE pp.set_code = s.code) AS priced,
  (SELECT count(*) FROM pp JOIN priced p ON p.printing_id = pp.printing_id AND p.market = m.market AND p.raw
    WHERE pp.set_code = s.code) AS raw_priced
FROM (SELECT DISTINCT code FROM card_set) s CROSS JOIN markets m
