-- Per set, its cards, the held and the missing ones, and what the cheapest copies of the latter cost.
WITH current AS (
  SELECT printing_id, arg_max(price, (captured_at, id)) AS price FROM price_point
  WHERE grading_company IS NULL AND currency = 'USD' AND price > 0 GROUP BY printing_id),
state AS (
  SELECT c.set_id, c.id,
         bool_or(p.id IN (SELECT printing_id FROM collection_item WHERE quantity > 0)) IS TRUE AS held,
         min(current.price) AS price
  FROM card c LEFT JOIN card_printing p ON p.card_id = c.id LEFT JOIN current ON current.printing_id = p.id
  GROUP BY c.set_id, c.id)
SELECT s.id AS set_id, s.code AS set_code, count(state.id) AS cards, count(*) FILTER (held) AS owned,
       count(*) FILTER (NOT held) AS missing, count(*) FILTER (NOT held AND price IS NULL) AS unpriced,
       CAST(round(coalesce(sum(price) FILTER (NOT held), 0) * 0.92, 2) AS DECIMAL(22,2)) AS missing_eur
FROM card_set s LEFT JOIN state ON state.set_id = s.id
GROUP BY s.id, s.code
