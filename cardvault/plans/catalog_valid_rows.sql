-- Staged rows a merge may use: card rows with a non-empty number, and every other row.
SELECT run_id, page, pos, kind, number FROM (
  SELECT run_id, kind, page, status, CAST(generate_subscripts(data, 1) - 1 AS INTEGER) AS pos,
         nullif(unnest(data).code, '') AS number FROM catalog_page)
WHERE status = 200 AND (kind <> 'card' OR (number IS NOT NULL AND number <> ''))
