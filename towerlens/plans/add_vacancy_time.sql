-- Vacant sites with status, dates and duration.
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
lease_facts AS (
  SELECT site_no, count(*) AS n, max(termination_date) AS last_term,
         bool_or(termination_date IS NULL) AS open_ended
  FROM le GROUP BY site_no
),
dated AS (
  SELECT v.*,
         CASE WHEN f.n > 0 THEN 'Naked' ELSE 'Always Naked' END AS vacancy_status,
         CASE WHEN f.n > 0 THEN CAST(f.last_term AS DATE) END AS tenant_termination_date,
         CASE WHEN f.n > 0 THEN CAST(f.last_term AS DATE)
              ELSE coalesce(CAST(v.date_start AS DATE), CAST(v.othvr_date AS DATE), DATE '2014-01-01') END AS vacancy_date
  FROM vacant v LEFT JOIN lease_facts f ON f.site_no = v.site_no
  WHERE NOT coalesce(f.open_ended, false)
),
timed AS (
  SELECT * EXCLUDE (ord),
         CAST(date_diff('day', vacancy_date, DATE '2024-09-13') AS BIGINT) AS vacancy_days,
         CAST(date_diff('day', vacancy_date, DATE '2024-09-13') // 30 AS BIGINT) AS vacancy_months,
         CAST(date_diff('day', vacancy_date, DATE '2024-09-13') // 365 AS BIGINT) AS vacancy_years,
         ord
  FROM dated
)
SELECT * EXCLUDE (ord) FROM timed
