-- Newest price per (printing, market, source, company, grade); nulls group together.
SELECT printing_id, market, source, grading_company, grade, price, currency, captured_at FROM (
  SELECT *, row_number() OVER (PARTITION BY printing_id, market, source, grading_company, grade
                               ORDER BY captured_at DESC, id DESC) AS rn
  FROM price_point) WHERE rn = 1
