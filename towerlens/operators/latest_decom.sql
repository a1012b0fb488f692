-- Each site's most recently created decommission project.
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
)
SELECT * FROM decom_latest
