-- Feed site keys that match no site.
-- DuckDB SQL over the raw exports registered as views under their table names.
WITH site_keys AS (SELECT DISTINCT site_no FROM tower_sites),
feed AS (
  SELECT 'tenant_leases' AS table_name, site_no AS key_value FROM tenant_leases
  UNION ALL SELECT 'leasing_deals', site_number FROM leasing_deals
  UNION ALL SELECT 'carrier_demand', site_no FROM carrier_demand
  UNION ALL SELECT 'decom_projects', site_number FROM decom_projects
  UNION ALL SELECT 'site_financials', tower_number FROM site_financials
)
SELECT table_name, key_value, CAST(count(*) AS BIGINT) AS rows,
       EXISTS (SELECT 1 FROM site_keys s WHERE s.site_no = upper(trim(f.key_value))) AS tidy_match
FROM feed f
WHERE key_value IS NOT NULL AND NOT EXISTS (SELECT 1 FROM site_keys s WHERE s.site_no = f.key_value)
GROUP BY table_name, key_value
