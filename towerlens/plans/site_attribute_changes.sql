-- Site attributes that changed between two exports.
-- DuckDB SQL over the raw exports registered as views under their table names.
WITH sites_all AS (SELECT *, row_number() OVER () AS ord FROM tower_sites),
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY export_date, site_no ORDER BY ord) AS rn FROM sites_all) WHERE rn = 1
),
o AS (SELECT * FROM firsts WHERE export_date = DATE '2024-08-14'),
n AS (SELECT * FROM firsts WHERE export_date = DATE '2024-09-13'),
cmp AS (
  SELECT o.site_no, 'status_of_progress' AS column_name, o.status_of_progress AS old_value, n.status_of_progress AS new_value FROM o JOIN n USING (site_no)
  UNION ALL SELECT o.site_no, 'site_cluster_name', o.site_cluster_name, n.site_cluster_name FROM o JOIN n USING (site_no)
  UNION ALL SELECT o.site_no, 'display_on_web', o.display_on_web, n.display_on_web FROM o JOIN n USING (site_no)
  UNION ALL SELECT o.site_no, 'date_start', strftime(o.date_start, '%Y-%m-%d %H:%M:%S'), strftime(n.date_start, '%Y-%m-%d %H:%M:%S') FROM o JOIN n USING (site_no)
  UNION ALL SELECT o.site_no, 'othvr_date', strftime(o.othvr_date, '%Y-%m-%d %H:%M:%S'), strftime(n.othvr_date, '%Y-%m-%d %H:%M:%S') FROM o JOIN n USING (site_no)
)
SELECT * FROM cmp WHERE old_value IS DISTINCT FROM new_value
