-- Each graded holding with its printing's newest price for the same company and grade.
WITH newest AS (
  SELECT * FROM (
    SELECT printing_id, grading_company, grade, price, currency, market, source, captured_at,
           row_number() OVER (PARTITION BY printing_id, grading_company, grade ORDER BY captured_at DESC, id DESC) AS rn
    FROM price_point
    WHERE printing_id IS NOT NULL AND grading_company IS NOT NULL AND grade IS NOT NULL) WHERE rn = 1)
SELECT ci.id AS item_id, cp.id AS printing_id, ci.grading_company, ci.grade, n.price, n.currency, n.market,
       n.source, n.captured_at
FROM collection_item ci
JOIN card_printing cp ON cp.id = ci.printing_id
JOIN card c ON c.id = cp.card_id
JOIN card_set s ON s.id = c.set_id
LEFT JOIN newest n ON n.printing_id = cp.id AND n.grading_company = ci.grading_company AND n.grade = ci.grade
WHERE ci.is_graded
