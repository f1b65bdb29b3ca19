-- Pages a sync call would process per run: a walk from the run's least page.
WITH RECURSIVE once AS (
  SELECT run_id, page, arg_max(kind, fetched_at) AS kind, arg_max(status, fetched_at) AS status,
         arg_max(CAST(coalesce(len(data), -1) AS INTEGER), fetched_at) AS items
  FROM catalog_page GROUP BY run_id, page),
starts AS (SELECT run_id, min(page) AS page FROM once GROUP BY run_id),
walk(run_id, page, n, items) AS (
  SELECT o.run_id, o.page, 1, o.items FROM starts s JOIN once o ON o.run_id = s.run_id AND o.page = s.page
  WHERE o.status = 200 AND o.items > 0
  UNION ALL
  SELECT o.run_id, o.page, w.n + 1, o.items FROM walk w JOIN once o ON o.run_id = w.run_id AND o.page = w.page + 1
  WHERE w.items >= 100 AND w.n < 60 AND o.status = 200 AND o.items > 0)
SELECT w.run_id, o.kind, w.page, w.items, w.page = max(w.page) OVER (PARTITION BY w.run_id) AS last
FROM walk w JOIN once o ON o.run_id = w.run_id AND o.page = w.page
