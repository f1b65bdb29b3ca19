-- Per printing series and UTC month: last price, low, high and distinct observations.
WITH one AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id) AS rn FROM price_point WHERE printing_id IS NOT NULL)
  WHERE rn = 1),
m AS (SELECT *, CAST(date_trunc('month', captured_at AT TIME ZONE 'UTC') AS DATE) AS month FROM one)
SELECT printing_id, market, source, grading_company, grade, currency, month,
       arg_max(price, (captured_at, id)) AS last_price, min(price) AS min_price, max(price) AS max_price,
       count(*) AS n
FROM m GROUP BY printing_id, market, source, grading_company, grade, currency, month
