-- Towers standing and let on the last day of every month.
-- DuckDB SQL over the raw exports registered as views under their table names.
WITH eligible AS (
  SELECT * FROM tower_sites
  WHERE export_date = DATE '2024-09-13' AND site_cluster_name = site_no
    AND (status_of_progress IS NULL OR status_of_progress IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A') OR status_of_progress = 'Built')
),
standing AS (SELECT site_no, CAST(min(date_start) AS DATE) AS since FROM eligible GROUP BY site_no HAVING min(date_start) IS NOT NULL),
covering AS (
  SELECT DISTINCT lease_no, site_no, monthly_rent, CAST(commencement_date AS DATE) AS first_day, coalesce(CAST(termination_date AS DATE), DATE '9999-12-31') AS end_day
  FROM tenant_leases WHERE export_date = DATE '2024-09-13'
),
months AS (
  SELECT last_day(CAST(m AS DATE)) AS month_end
  FROM (SELECT unnest(generate_series(date_trunc('month', (SELECT min(since) FROM standing)), TIMESTAMP '2024-08-01', INTERVAL 1 MONTH)) AS m)
),
stood AS (SELECT month_end, count(*) AS standing_sites FROM months JOIN standing ON since <= month_end GROUP BY month_end),
let AS (
  SELECT month_end, count(DISTINCT c.site_no) AS leased_sites, sum(monthly_rent) AS monthly_rent
  FROM months JOIN covering c ON first_day <= month_end AND end_day > month_end JOIN standing s ON s.site_no = c.site_no AND since <= month_end
  GROUP BY month_end
)
SELECT month_end, standing_sites, coalesce(leased_sites, 0) AS leased_sites, CAST(monthly_rent AS DECIMAL(28,2)) AS monthly_rent,
       1 - coalesce(leased_sites, 0) / CAST(standing_sites AS DOUBLE) AS vacant_share
FROM stood LEFT JOIN let USING (month_end)
