-- Printing price series whose newest observation is older than 90 days before 2026-12-01 UTC.
SELECT printing_id, market, source, grading_company, grade, max(captured_at) AS last_captured_at,
       CAST((epoch_us(TIMESTAMPTZ '2026-12-01 00:00:00+00') - epoch_us(max(captured_at))) // 86400000000 AS INTEGER) AS age_days
FROM price_point WHERE printing_id IS NOT NULL
GROUP BY printing_id, market, source, grading_company, grade
HAVING max(captured_at) < TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 90 DAY
