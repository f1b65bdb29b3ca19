-- One row per set with its least release date and presence flag per language.
SELECT s.id AS set_id, s.code,
  min(a.release_date) FILTER (WHERE a.language = 'JP') AS release_jp,
  min(a.release_date) FILTER (WHERE a.language = 'EN') AS release_en,
  min(a.release_date) FILTER (WHERE a.language = 'FR') AS release_fr,
  min(a.release_date) FILTER (WHERE a.language = 'CN') AS release_cn,
  coalesce(bool_or(a.language = 'JP'), false) AS available_jp,
  coalesce(bool_or(a.language = 'EN'), false) AS available_en,
  coalesce(bool_or(a.language = 'FR'), false) AS available_fr,
  coalesce(bool_or(a.language = 'CN'), false) AS available_cn
FROM card_set s LEFT JOIN card_set_availability a ON a.set_id = s.id
GROUP BY s.id, s.code
