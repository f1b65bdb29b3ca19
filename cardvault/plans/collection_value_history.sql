-- The collection's euro value at each month end of the USD reference price history.
WITH refs AS (
  SELECT * FROM (
    SELECT printing_id, price, captured_at, id, CAST(date_trunc('month', captured_at) AS DATE) AS m,
           CASE WHEN grading_company IS NULL AND market = 'JP' THEN 'jp'
                WHEN grading_company IS NULL AND market = 'EN' THEN 'en'
                WHEN grading_company = 'PSA' AND grade = 10.0 THEN 'psa10' END AS slot
    FROM price_point WHERE printing_id IS NOT NULL AND currency = 'USD' AND captured_at IS NOT NULL)
  WHERE slot IS NOT NULL),
months AS (
  SELECT CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS month FROM refs),
held AS (
  SELECT ci.printing_id, ci.quantity,
         coalesce(ci.is_graded AND ci.grading_company = 'PSA' AND ci.grade = 10.0, false) AS psa10,
         CAST(date_trunc('month', ci.acquired_date) AS DATE) AS since
  FROM collection_item ci
  JOIN card_printing cp ON cp.id = ci.printing_id
  JOIN card c ON c.id = cp.card_id
  JOIN card_set s ON s.id = c.set_id
  WHERE ci.source_app = 'OJA'),
known AS (
  SELECT mo.month, r.printing_id,
         arg_max_null(r.price, (r.captured_at, r.id)) FILTER (WHERE r.slot = 'jp') AS usd_jp,
         arg_max_null(r.price, (r.captured_at, r.id)) FILTER (WHERE r.slot = 'en') AS usd_en,
         arg_max_null(r.price, (r.captured_at, r.id)) FILTER (WHERE r.slot = 'psa10') AS usd_psa10
  FROM months mo JOIN refs r ON r.m <= mo.month
  GROUP BY mo.month, r.printing_id),
lines AS (
  SELECT a.month, h.quantity,
         CAST(round(CASE WHEN h.psa10 AND a.usd_psa10 IS NOT NULL THEN a.usd_psa10
                         ELSE coalesce(a.usd_jp, a.usd_en) END * h.quantity * 0.92, 2) AS DECIMAL(12,2)) AS v
  FROM held h JOIN known a ON a.printing_id = h.printing_id
  WHERE h.since IS NULL OR h.since <= a.month)
SELECT month, last_day(month) AS month_end, count(*) AS priced_lines, sum(quantity) AS priced_copies,
       CAST(sum(v) AS DECIMAL(22,2)) AS value_eur
FROM lines WHERE v IS NOT NULL GROUP BY month
