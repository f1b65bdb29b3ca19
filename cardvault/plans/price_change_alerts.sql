-- Price series whose newest observation moved more than 20 % against the previous observation.
WITH obs AS (
  SELECT printing_id, market, source, grading_company, grade, currency, captured_at, id, price
  FROM price_point
  WHERE printing_id IS NOT NULL AND price IS NOT NULL AND captured_at IS NOT NULL),
newest AS (
  SELECT printing_id, market, source, grading_company, grade, currency,
         max((captured_at, id)) AS n_key, arg_max(price, (captured_at, id)) AS n_price,
         arg_max(id, (captured_at, id)) AS n_id, max(captured_at) AS n_at
  FROM obs GROUP BY ALL),
previous AS (
  SELECT o.printing_id, o.market, o.source, o.grading_company, o.grade, o.currency, n.n_at, n.n_price,
         arg_max(o.price, (o.captured_at, o.id)) AS previous_price,
         arg_max(o.captured_at, (o.captured_at, o.id)) AS previous_at
  FROM obs o JOIN newest n
    ON o.printing_id IS NOT DISTINCT FROM n.printing_id AND o.market IS NOT DISTINCT FROM n.market
   AND o.source IS NOT DISTINCT FROM n.source AND o.grading_company IS NOT DISTINCT FROM n.grading_company
   AND o.grade IS NOT DISTINCT FROM n.grade AND o.currency IS NOT DISTINCT FROM n.currency
  WHERE (o.captured_at, o.id) < n.n_key AND o.id IS DISTINCT FROM n.n_id
  GROUP BY ALL)
SELECT printing_id, market, source, grading_company, grade, currency, previous_price, previous_at,
       n_price AS price, n_at AS captured_at,
       -- the share rounded half away from zero to six places, in exact integer arithmetic on cents
       CAST(sign(d) * ((abs(d) * 2000000 + b) // (2 * b)) AS DECIMAL(38, 0)) * CAST(0.000001 AS DECIMAL(7, 6))
         AS change_share
FROM (SELECT *, CAST((n_price - previous_price) * 100 AS HUGEINT) AS d,
             CAST(previous_price * 100 AS HUGEINT) AS b FROM previous)
WHERE previous_price > 0 AND abs(n_price - previous_price) > 0.2 * previous_price
