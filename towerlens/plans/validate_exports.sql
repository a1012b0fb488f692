-- Rows the exact-match rules would silently mishandle.
-- DuckDB SQL over the raw exports registered as views under their table names.
WITH site_counts AS (SELECT export_date, site_no, count(*) AS n FROM tower_sites GROUP BY 1, 2),
s AS (SELECT t.*, c.n FROM tower_sites t JOIN site_counts c USING (export_date, site_no)),
site_keys AS (SELECT DISTINCT site_no FROM tower_sites),
export_keys AS (SELECT DISTINCT export_date, site_no FROM tower_sites)
SELECT 'tower_sites' AS table_name, 'duplicate_site_rows' AS check_name, CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS bad_rows FROM s
UNION ALL SELECT 'tower_sites', 'near_built_status', CAST(count(*) FILTER (WHERE status_of_progress IS DISTINCT FROM 'Built' AND lower(trim(status_of_progress)) = 'built') AS BIGINT) FROM s
UNION ALL SELECT 'tower_sites', 'near_yes_web_flag', CAST(count(*) FILTER (WHERE display_on_web IS DISTINCT FROM 'Yes' AND lower(trim(display_on_web)) = 'yes') AS BIGINT) FROM s
UNION ALL SELECT 'tower_sites', 'missing_coordinates', CAST(count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL OR (latitude = 0 AND longitude = 0)) AS BIGINT) FROM s
UNION ALL SELECT 'tenant_leases', 'nonstandard_active_flag', CAST(count(*) FILTER (WHERE is_active IS NULL OR is_active NOT IN ('Yes', 'No')) AS BIGINT) FROM tenant_leases
UNION ALL SELECT 'tenant_leases', 'unknown_site', CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM export_keys k WHERE k.site_no = l.site_no AND k.export_date = l.export_date)) AS BIGINT) FROM tenant_leases l
UNION ALL SELECT 'leasing_deals', 'unknown_site', CAST(count(*) FILTER (WHERE site_number IS NULL OR site_number NOT IN (SELECT site_no FROM site_keys)) AS BIGINT) FROM leasing_deals
UNION ALL SELECT 'carrier_demand', 'unknown_site', CAST(count(*) FILTER (WHERE site_no IS NULL OR site_no NOT IN (SELECT site_no FROM site_keys)) AS BIGINT) FROM carrier_demand
UNION ALL SELECT 'decom_projects', 'unknown_site', CAST(count(*) FILTER (WHERE site_number IS NULL OR site_number NOT IN (SELECT site_no FROM site_keys)) AS BIGINT) FROM decom_projects
UNION ALL SELECT 'site_financials', 'unknown_site', CAST(count(*) FILTER (WHERE tower_number IS NULL OR tower_number NOT IN (SELECT site_no FROM site_keys)) AS BIGINT) FROM site_financials
