-- One row per listing of every landed search response.
SELECT run_id, batch_no, code, fetched_at, pos, p.id AS listing_id, p."product-name" AS product_name,
       p."console-name" AS console_name, p."tcg-id" AS tcg_id, p."loose-price" AS loose_price,
       p."manual-only-price" AS manual_only_price, p."graded-price" AS graded_price,
       p."box-only-price" AS box_only_price, p."bgs-10-price" AS bgs_10_price,
       p."condition-17-price" AS condition_17_price, p."condition-18-price" AS condition_18_price
FROM (SELECT run_id, batch_no, code, fetched_at, CAST(generate_subscripts(products, 1) - 1 AS INTEGER) AS pos,
             unnest(products) AS p FROM price_response)
