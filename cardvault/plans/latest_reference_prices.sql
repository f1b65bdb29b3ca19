-- Every printing's newest raw JP, raw EN and PSA 10 price, as correlated top-1 lookups.
SELECT cp.id AS printing_id,
  (SELECT pp.price FROM price_point pp WHERE pp.printing_id = cp.id AND pp.grading_company IS NULL
     AND pp.market = 'JP' ORDER BY pp.captured_at DESC, pp.id DESC LIMIT 1) AS price_jp,
  (SELECT pp.price FROM price_point pp WHERE pp.printing_id = cp.id AND pp.grading_company IS NULL
     AND pp.market = 'EN' ORDER BY pp.captured_at DESC, pp.id DESC LIMIT 1) AS price_en,
  (SELECT pp.price FROM price_point pp WHERE pp.printing_id = cp.id AND pp.grading_company = 'PSA'
     AND pp.grade = 10.0 ORDER BY pp.captured_at DESC, pp.id DESC LIMIT 1) AS price_psa10
FROM card_printing cp
