-- Removed towers whose land still has operating expenses.
-- DuckDB SQL over the raw exports registered as views under their table names.
WITH decom_parsed AS (
  SELECT *, CASE WHEN created_date IS NULL OR created_date IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A') THEN NULL
       ELSE coalesce(
         CASE WHEN regexp_full_match(created_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(created_date, '%m/%d/%Y') END,
         CASE WHEN regexp_full_match(created_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(created_date, '%Y-%m-%d') END,
         CASE WHEN regexp_full_match(created_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}') THEN try_strptime(created_date, '%m/%d/%Y %H:%M') END,
         CASE WHEN regexp_full_match(created_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(created_date, '%Y-%m-%d %H:%M:%S') END,
         error('unreadable created_date: ' || created_date))
  END AS created_at, row_number() OVER () AS dord
  FROM decom_projects
),
decom_latest AS (
  SELECT site_number AS site_no, project_id, created_at,
         legacy_decom_status AS decom_status, project_status AS decom_project_status,
         property_restored_date AS decom_date
  FROM (
    SELECT *, row_number() OVER (PARTITION BY site_number ORDER BY created_at DESC NULLS LAST, dord) AS rn
    FROM decom_parsed
  ) WHERE rn = 1
),
f AS (SELECT *, row_number() OVER () AS ford, CASE WHEN source_file = 'data.xlsx' THEN CAST(0 AS HUGEINT)
            WHEN regexp_full_match(source_file, 'data \(([0-9]+)\)\.xlsx')
            THEN CAST(regexp_extract(source_file, 'data \(([0-9]+)\)\.xlsx', 1) AS HUGEINT) END AS version FROM site_financials),
costs AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY tower_number ORDER BY ford) AS rn FROM f WHERE version = (SELECT max(version) FROM f)
  ) WHERE rn = 1
)
SELECT d.site_no, d.project_id, CAST(d.decom_date AS DATE) AS restored_date,
       CAST(date_diff('day', CAST(d.decom_date AS DATE), DATE '2024-09-13') AS BIGINT) AS days_since_restored,
       c.monthly_site_operating_expenses, c.monthly_ground_rent,
       (SELECT count(DISTINCT lease_no) FROM tenant_leases l WHERE l.export_date = DATE '2024-09-13' AND l.site_no = d.site_no AND l.is_active = 'Yes') AS active_leases
FROM decom_latest d JOIN costs c ON c.tower_number = d.site_no
WHERE CAST(d.decom_date AS DATE) <= DATE '2024-09-13' AND c.monthly_site_operating_expenses > 0
