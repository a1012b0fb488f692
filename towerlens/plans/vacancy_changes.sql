-- Sites newly vacant and no longer vacant between two exports.
-- DuckDB SQL over the raw exports registered as views under their table names.
WITH sites_all AS (SELECT *, row_number() OVER () AS ord FROM tower_sites),
s_p AS (SELECT * FROM sites_all WHERE export_date = DATE '2024-08-14'),
le_p AS (SELECT * FROM tenant_leases WHERE export_date = DATE '2024-08-14'),
eligible_p AS (
  SELECT * FROM s_p
  WHERE (status_of_progress IS NULL OR status_of_progress IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A') OR status_of_progress = 'Built')
    AND site_cluster_name = site_no
),
excluded_p AS (
  SELECT site_no FROM le_p WHERE is_active = 'Yes'
  UNION SELECT site_no FROM le_p
        WHERE is_active = 'No' AND termination_date IS NULL AND commencement_date > (DATE '2024-08-14' - INTERVAL 18 MONTH)
  UNION SELECT site_no FROM eligible_p
        WHERE date_start > (DATE '2024-08-14' - INTERVAL 18 MONTH) AND EXISTS (SELECT 1 FROM le_p WHERE le_p.site_no = eligible_p.site_no)
  UNION SELECT site_no FROM eligible_p WHERE display_on_web IS DISTINCT FROM 'Yes'
  UNION SELECT site_no FROM eligible_p WHERE othvr_date > (DATE '2024-08-14' - INTERVAL 18 MONTH)
),
vacant_p AS (
  SELECT * FROM eligible_p e WHERE NOT EXISTS (SELECT 1 FROM excluded_p x WHERE x.site_no = e.site_no)
),
lease_facts_p AS (
  SELECT site_no, count(*) AS n, max(termination_date) AS last_term,
         bool_or(termination_date IS NULL) AS open_ended
  FROM le_p GROUP BY site_no
),
dated_p AS (
  SELECT v.*,
         CASE WHEN f.n > 0 THEN 'Naked' ELSE 'Always Naked' END AS vacancy_status,
         CASE WHEN f.n > 0 THEN CAST(f.last_term AS DATE) END AS tenant_termination_date,
         CASE WHEN f.n > 0 THEN CAST(f.last_term AS DATE)
              ELSE coalesce(CAST(v.date_start AS DATE), CAST(v.othvr_date AS DATE), DATE '2014-01-01') END AS vacancy_date
  FROM vacant_p v LEFT JOIN lease_facts_p f ON f.site_no = v.site_no
  WHERE NOT coalesce(f.open_ended, false)
),
timed_p AS (
  SELECT * EXCLUDE (ord),
         CAST(date_diff('day', vacancy_date, DATE '2024-08-14') AS BIGINT) AS vacancy_days,
         CAST(date_diff('day', vacancy_date, DATE '2024-08-14') // 30 AS BIGINT) AS vacancy_months,
         CAST(date_diff('day', vacancy_date, DATE '2024-08-14') // 365 AS BIGINT) AS vacancy_years,
         ord
  FROM dated_p
),
s_n AS (SELECT * FROM sites_all WHERE export_date = DATE '2024-09-13'),
le_n AS (SELECT * FROM tenant_leases WHERE export_date = DATE '2024-09-13'),
eligible_n AS (
  SELECT * FROM s_n
  WHERE (status_of_progress IS NULL OR status_of_progress IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A') OR status_of_progress = 'Built')
    AND site_cluster_name = site_no
),
excluded_n AS (
  SELECT site_no FROM le_n WHERE is_active = 'Yes'
  UNION SELECT site_no FROM le_n
        WHERE is_active = 'No' AND termination_date IS NULL AND commencement_date > (DATE '2024-09-13' - INTERVAL 18 MONTH)
  UNION SELECT site_no FROM eligible_n
        WHERE date_start > (DATE '2024-09-13' - INTERVAL 18 MONTH) AND EXISTS (SELECT 1 FROM le_n WHERE le_n.site_no = eligible_n.site_no)
  UNION SELECT site_no FROM eligible_n WHERE display_on_web IS DISTINCT FROM 'Yes'
  UNION SELECT site_no FROM eligible_n WHERE othvr_date > (DATE '2024-09-13' - INTERVAL 18 MONTH)
),
vacant_n AS (
  SELECT * FROM eligible_n e WHERE NOT EXISTS (SELECT 1 FROM excluded_n x WHERE x.site_no = e.site_no)
),
lease_facts_n AS (
  SELECT site_no, count(*) AS n, max(termination_date) AS last_term,
         bool_or(termination_date IS NULL) AS open_ended
  FROM le_n GROUP BY site_no
),
dated_n AS (
  SELECT v.*,
         CASE WHEN f.n > 0 THEN 'Naked' ELSE 'Always Naked' END AS vacancy_status,
         CASE WHEN f.n > 0 THEN CAST(f.last_term AS DATE) END AS tenant_termination_date,
         CASE WHEN f.n > 0 THEN CAST(f.last_term AS DATE)
              ELSE coalesce(CAST(v.date_start AS DATE), CAST(v.othvr_date AS DATE), DATE '2014-01-01') END AS vacancy_date
  FROM vacant_n v LEFT JOIN lease_facts_n f ON f.site_no = v.site_no
  WHERE NOT coalesce(f.open_ended, false)
),
timed_n AS (
  SELECT * EXCLUDE (ord),
         CAST(date_diff('day', vacancy_date, DATE '2024-09-13') AS BIGINT) AS vacancy_days,
         CAST(date_diff('day', vacancy_date, DATE '2024-09-13') // 30 AS BIGINT) AS vacancy_months,
         CAST(date_diff('day', vacancy_date, DATE '2024-09-13') // 365 AS BIGINT) AS vacancy_years,
         ord
  FROM dated_n
)
SELECT site_no, 'New naked site' AS change FROM timed_n n
WHERE NOT EXISTS (SELECT 1 FROM timed_p p WHERE p.site_no IS NOT DISTINCT FROM n.site_no)
UNION ALL
SELECT site_no, 'No longer naked' AS change FROM timed_p p
WHERE NOT EXISTS (SELECT 1 FROM timed_n n WHERE n.site_no IS NOT DISTINCT FROM p.site_no)
