-- One price row per id, the greatest created_at then captured_at winning.
SELECT id, printing_id, product_id, market, source, grading_company, grade, price, currency, captured_at, created_at
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_at DESC, captured_at DESC) AS rn FROM price_point)
WHERE rn = 1
