-- Conformed decommission table with parsed created dates.
-- DuckDB SQL over the raw exports registered as views under their table names.
WITH d AS (
  SELECT *, CAST(row_number() OVER () - 1 AS BIGINT) AS src_ord,
         CASE WHEN created_date IS NULL OR created_date IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A') THEN NULL
       ELSE coalesce(
         CASE WHEN regexp_full_match(created_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(created_date, '%m/%d/%Y') END,
         CASE WHEN regexp_full_match(created_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(created_date, '%Y-%m-%d') END,
         CASE WHEN regexp_full_match(created_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}') THEN try_strptime(created_date, '%m/%d/%Y %H:%M') END,
         CASE WHEN regexp_full_match(created_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(created_date, '%Y-%m-%d %H:%M:%S') END,
         NULL)
  END AS created_at
  FROM decom_projects
)
SELECT project_id, site_number, project_name, created_date, created_at, project_status, legacy_decom_status,
       property_restored_date, src_ord
FROM d WHERE created_at IS NOT NULL OR created_date IS NULL OR created_date IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A')
