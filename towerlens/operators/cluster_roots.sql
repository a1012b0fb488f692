-- Each site's cluster root by following cluster pointers.
-- DuckDB SQL over the raw exports registered as views under their table names.
WITH RECURSIVE sites_all AS (SELECT *, row_number() OVER () AS ord FROM tower_sites),
ptr AS (
  SELECT site_no, site_cluster_name AS target FROM (
    SELECT *, row_number() OVER (PARTITION BY site_no ORDER BY ord) AS rn FROM sites_all WHERE export_date = DATE '2024-09-13'
  ) WHERE rn = 1
),
walk(start, node, hops) AS (
  SELECT site_no, site_no, CAST(0 AS BIGINT) FROM ptr
  UNION ALL
  SELECT w.start, p.target, w.hops + 1
  FROM walk w JOIN ptr p ON p.site_no = w.node
  WHERE p.target IS DISTINCT FROM p.site_no AND p.target IN (SELECT site_no FROM ptr)
    AND w.hops < (SELECT count(*) FROM ptr)
),
roots AS (
  SELECT w.start, w.node, w.hops FROM walk w JOIN ptr p ON p.site_no = w.node WHERE p.target = p.site_no
)
SELECT p.site_no, r.node AS cluster_root, r.hops
FROM ptr p LEFT JOIN (SELECT start, arg_min(node, hops) AS node, min(hops) AS hops FROM roots GROUP BY start) r ON r.start = p.site_no
