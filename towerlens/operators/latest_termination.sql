-- Each site's lease row with the latest termination date.
-- DuckDB SQL over the raw exports registered as views under their table names.
WITH l AS (SELECT *, row_number() OVER () AS lord FROM tenant_leases)
SELECT site_no, lease_no, is_active, commencement_date, termination_date FROM (
  SELECT *, row_number() OVER (PARTITION BY site_no ORDER BY termination_date DESC, lord) AS rn
  FROM l WHERE export_date = DATE '2024-09-13' AND termination_date IS NOT NULL
) WHERE rn = 1
