-- Language, bracketed label, variant slug and marketplace id of every listing.
WITH l AS (
  SELECT run_id, batch_no, code, CAST(generate_subscripts(products, 1) - 1 AS INTEGER) AS pos, unnest(products) AS p
  FROM price_response),
a AS (
  SELECT run_id, batch_no, code, pos,
         CASE WHEN contains(lower(p."console-name"), 'japanese') THEN 'JP' ELSE 'EN' END AS language,
         nullif(regexp_extract(coalesce(p."product-name", ''), '\[([^\]]+)\]', 1), '') AS variant_label,
         CASE WHEN p."tcg-id" IS NULL OR p."tcg-id" IN ('', '0') THEN NULL ELSE p."tcg-id" END AS tcg_id
  FROM l)
SELECT run_id, batch_no, code, pos, language, variant_label,
       coalesce(nullif(regexp_replace(regexp_replace(lower(variant_label), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g'), ''),
                'normal') AS variant,
       tcg_id
FROM a
