-- Price rows that can fill a reference slot, tagged with it.
SELECT id, printing_id, product_id,
       CASE WHEN grading_company IS NULL AND market = 'JP' THEN 'jp'
            WHEN grading_company IS NULL AND market = 'EN' THEN 'en'
            ELSE 'psa10' END AS slot,
       market, source, grading_company, grade, price, currency, captured_at
FROM price_point
WHERE (grading_company IS NULL AND market IN ('JP', 'EN'))
   OR (grading_company = 'PSA' AND grade = 10.0)
