-- The first slice of 30 card numbers in code-point order.
SELECT rank, number FROM (
  SELECT row_number() OVER (ORDER BY number COLLATE "binary" NULLS LAST, id NULLS LAST) AS rank, number FROM card)
WHERE rank > 0 AND rank <= 30
