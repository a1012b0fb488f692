-- Vacant sites with their latest lease termination.
-- DuckDB SQL over the raw exports registered as views under their table names.
WITH sites_all AS (SELECT *, row_number() OVER () AS ord FROM tower_sites),
s AS (SELECT * FROM sites_all WHERE export_date = DATE '2024-09-13'),
l AS (SELECT *, row_number() OVER () AS lord FROM tenant_leases),
le AS (SELECT * FROM l WHERE export_date = DATE '2024-09-13'),
eligible AS (
  SELECT * FROM s
  WHERE (status_of_progress IS NULL OR status_of_progress IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A') OR status_of_progress = 'Built')
    AND site_cluster_name = site_no
),
excluded AS (
  SELECT site_no FROM le WHERE is_active = 'Yes'
  UNION SELECT site_no FROM le
        WHERE is_active = 'No' AND termination_date IS NULL AND commencement_date > (DATE '2024-09-13' - INTERVAL 18 MONTH)
  UNION SELECT site_no FROM eligible
        WHERE date_start > (DATE '2024-09-13' - INTERVAL 18 MONTH) AND EXISTS (SELECT 1 FROM le WHERE le.site_no = eligible.site_no)
  UNION SELECT site_no FROM eligible WHERE display_on_web IS DISTINCT FROM 'Yes'
  UNION SELECT site_no FROM eligible WHERE othvr_date > (DATE '2024-09-13' - INTERVAL 18 MONTH)
),
vacant AS (
  SELECT * FROM eligible e WHERE NOT EXISTS (SELECT 1 FROM excluded x WHERE x.site_no = e.site_no)
),
kept AS (SELECT * FROM vacant v WHERE NOT EXISTS (SELECT 1 FROM le WHERE le.site_no = v.site_no AND le.termination_date IS NULL)),
terminated AS (
  SELECT k.*, (SELECT max(termination_date) FROM le WHERE le.site_no = k.site_no) AS tenant_termination_date FROM kept k
)
SELECT * EXCLUDE (ord) FROM terminated
