-- Per card: languages printed and the printing count.
SELECT c.id AS card_id, c.number,
  coalesce(bool_or(cp.language = 'JP'), false) AS has_jp, coalesce(bool_or(cp.language = 'EN'), false) AS has_en,
  coalesce(bool_or(cp.language = 'FR'), false) AS has_fr, coalesce(bool_or(cp.language = 'CN'), false) AS has_cn,
  count(cp.id) AS printings
FROM card c LEFT JOIN card_printing cp ON cp.card_id = c.id
GROUP BY c.id, c.number
