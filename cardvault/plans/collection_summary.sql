-- The valued collection summarised in one row.
WITH slotted AS (
  SELECT printing_id, price, captured_at, id,
         CASE WHEN grading_company IS NULL AND market = 'JP' THEN 'jp'
              WHEN grading_company IS NULL AND market = 'EN' THEN 'en'
              WHEN grading_company = 'PSA' AND grade = 10.0 THEN 'psa10' END AS slot
  FROM price_point WHERE printing_id IS NOT NULL AND currency = 'USD'),
ranked AS (
  SELECT printing_id, slot, price,
         row_number() OVER (PARTITION BY printing_id, slot ORDER BY captured_at DESC, id DESC) AS rn
  FROM slotted WHERE slot IS NOT NULL),
refs AS (
  SELECT printing_id,
         max(price) FILTER (WHERE slot = 'jp') AS usd_jp,
         max(price) FILTER (WHERE slot = 'en') AS usd_en,
         max(price) FILTER (WHERE slot = 'psa10') AS usd_psa10
  FROM ranked WHERE rn = 1 GROUP BY printing_id),
held AS (
  SELECT ci.id AS item_id, ci.quantity, ci.is_graded, ci.grading_company, ci.grade, s.code AS set_code,
         s.name AS set_name, r.usd_jp, r.usd_en, r.usd_psa10,
         (ci.is_graded AND ci.grading_company = 'PSA' AND ci.grade = 10.0) AS psa10_copy
  FROM collection_item ci
  JOIN card_printing cp ON cp.id = ci.printing_id
  JOIN card c ON c.id = cp.card_id
  JOIN card_set s ON s.id = c.set_id
  LEFT JOIN refs r ON r.printing_id = cp.id
  WHERE ci.source_app = 'OJA'),
valued AS (
  SELECT *,
    CASE WHEN psa10_copy AND usd_psa10 IS NOT NULL THEN 'psa10' WHEN usd_jp IS NOT NULL THEN 'jp'
         WHEN usd_en IS NOT NULL THEN 'en' END AS price_slot,
    CASE WHEN psa10_copy AND usd_psa10 IS NOT NULL THEN usd_psa10 ELSE coalesce(usd_jp, usd_en) END AS unit_price
  FROM held),
final AS (
  SELECT *, CAST(round(unit_price * quantity * 0.92, 2) AS DECIMAL(12,2)) AS value_eur FROM valued)
SELECT count(*) AS lines, coalesce(sum(quantity), 0)::BIGINT AS copies, count(*) FILTER (WHERE psa10_copy) AS psa10_lines, CAST(coalesce(sum(value_eur), 0) AS DECIMAL(22,2)) AS total_eur, count(*) FILTER (WHERE value_eur IS NULL) AS unpriced FROM final
