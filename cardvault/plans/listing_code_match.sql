-- Listings whose name holds the searched code, literally, not followed by an ASCII letter or digit.
SELECT run_id, batch_no, code, pos, listing_id, product_name FROM (
  SELECT run_id, batch_no, code, CAST(generate_subscripts(products, 1) - 1 AS INTEGER) AS pos,
         unnest(products).id AS listing_id, unnest(products)."product-name" AS product_name FROM price_response)
WHERE regexp_matches(coalesce(product_name, ''), regexp_escape(code) || '([^A-Za-z0-9]|$)')
