-- The seven cent columns of every matched listing as priced (company, grade) rows above zero.
WITH listings AS (
  SELECT run_id, batch_no, code, CAST(generate_subscripts(products, 1) - 1 AS INTEGER) AS pos, unnest(products) AS p
  FROM price_response),
matched AS (
  SELECT * FROM listings
  WHERE regexp_matches(coalesce(p."product-name", ''), regexp_escape(code) || '([^A-Za-z0-9]|$)')),
cols AS (
  SELECT run_id, batch_no, code, pos,
         CASE WHEN contains(lower(p."console-name"), 'japanese') THEN 'JP' ELSE 'EN' END AS market,
         unnest([
           {'c': 'loose-price', 'company': NULL, 'grade': NULL, 'v': p."loose-price"},
           {'c': 'manual-only-price', 'company': 'PSA', 'grade': 10.0, 'v': p."manual-only-price"},
           {'c': 'graded-price', 'company': 'PSA', 'grade': 9.0, 'v': p."graded-price"},
           {'c': 'box-only-price', 'company': 'PSA', 'grade': 9.5, 'v': p."box-only-price"},
           {'c': 'bgs-10-price', 'company': 'BGS', 'grade': 10.0, 'v': p."bgs-10-price"},
           {'c': 'condition-17-price', 'company': 'CGC', 'grade': 10.0, 'v': p."condition-17-price"},
           {'c': 'condition-18-price', 'company': 'SGC', 'grade': 10.0, 'v': p."condition-18-price"}]) AS g
  FROM matched)
SELECT run_id, batch_no, code, pos, g.c AS price_column, market, CAST(g.company AS VARCHAR) AS grading_company,
       CAST(g.grade AS DECIMAL(3,1)) AS grade,
       CAST(round(TRY_CAST(g.v AS DECIMAL(30,6)) * 0.01, 2) AS DECIMAL(12,2)) AS price
FROM cols WHERE TRY_CAST(g.v AS DECIMAL(30,6)) > 0
