-- Vacant sites per export date, status and duration band.
-- DuckDB SQL over the raw exports registered as views under their table names.
WITH sites_all AS (SELECT *, row_number() OVER () AS ord FROM tower_sites),
eligible AS (
  SELECT * FROM sites_all
  WHERE (status_of_progress IS NULL OR status_of_progress IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A') OR status_of_progress = 'Built')
    AND site_cluster_name = site_no
),
excluded AS (
  SELECT export_date, site_no FROM tenant_leases WHERE is_active = 'Yes'
  UNION SELECT export_date, site_no FROM tenant_leases
        WHERE is_active = 'No' AND termination_date IS NULL AND commencement_date > export_date - INTERVAL 18 MONTH
  UNION SELECT export_date, site_no FROM eligible e
        WHERE date_start > export_date - INTERVAL 18 MONTH
          AND EXISTS (SELECT 1 FROM tenant_leases l WHERE l.site_no = e.site_no AND l.export_date = e.export_date)
  UNION SELECT export_date, site_no FROM eligible WHERE display_on_web IS DISTINCT FROM 'Yes'
  UNION SELECT export_date, site_no FROM eligible WHERE othvr_date > export_date - INTERVAL 18 MONTH
),
vacant AS (
  SELECT * FROM eligible e
  WHERE NOT EXISTS (SELECT 1 FROM excluded x WHERE x.site_no = e.site_no AND x.export_date = e.export_date)
),
lease_facts AS (
  SELECT export_date, site_no, count(*) AS n, max(termination_date) AS last_term, bool_or(termination_date IS NULL) AS open_ended
  FROM tenant_leases GROUP BY export_date, site_no
),
dated AS (
  SELECT v.export_date, v.site_no,
         CASE WHEN f.n > 0 THEN 'Naked' ELSE 'Always Naked' END AS vacancy_status,
         CASE WHEN f.n > 0 THEN CAST(f.last_term AS DATE)
              ELSE coalesce(CAST(v.date_start AS DATE), CAST(v.othvr_date AS DATE), DATE '2014-01-01') END AS vacancy_date
  FROM vacant v LEFT JOIN lease_facts f ON f.site_no = v.site_no AND f.export_date = v.export_date
  WHERE NOT coalesce(f.open_ended, false)
),
history AS (
  SELECT export_date, site_no, vacancy_status, vacancy_date,
       CAST(date_diff('day', vacancy_date, export_date) AS BIGINT) AS vacancy_days
  FROM dated
)
SELECT export_date, vacancy_status,
       CASE WHEN vacancy_days < 0 THEN 'not yet vacant'
            WHEN vacancy_days // 365 = 0 THEN 'under 1 year'
            WHEN vacancy_days // 365 <= 2 THEN '1 to 3 years'
            WHEN vacancy_days // 365 <= 4 THEN '3 to 5 years'
            ELSE '5 years or more' END AS duration_band,
       CAST(count(*) AS BIGINT) AS sites, CAST(count(DISTINCT site_no) AS BIGINT) AS distinct_sites
FROM history GROUP BY 1, 2, 3
