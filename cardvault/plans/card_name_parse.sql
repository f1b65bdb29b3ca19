-- Clean name and variant label of every catalog item name.
WITH items AS (
  SELECT run_id, page, CAST(generate_subscripts(data, 1) - 1 AS INTEGER) AS pos, unnest(data).name AS name
  FROM catalog_page),
g AS (
  SELECT *, list_filter(
           list_transform(regexp_extract_all(coalesce(name, ''), '\(([^)]+)\)', 1),
                          lambda x: regexp_replace(x, '^[\s\x{0B}\p{Z}\x{FEFF}]+|[\s\x{0B}\p{Z}\x{FEFF}]+$', '', 'g')),
           lambda x: NOT regexp_full_match(x, '[0-9]+')) AS labels
  FROM items)
SELECT run_id, page, pos, name,
       regexp_replace(regexp_replace(coalesce(name, ''), '[\s\x{0B}\p{Z}\x{FEFF}]*\([^)]*\)', '', 'g'),
                      '^[\s\x{0B}\p{Z}\x{FEFF}]+|[\s\x{0B}\p{Z}\x{FEFF}]+$', '', 'g') AS clean_name,
       labels[-1] AS variant_label
FROM g
