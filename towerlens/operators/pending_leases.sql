-- Inactive leases without termination that commenced after the cutoff.
-- DuckDB SQL over the raw exports registered as views under their table names.
SELECT * FROM tenant_leases
WHERE export_date = DATE '2024-09-13' AND is_active = 'No' AND termination_date IS NULL
  AND commencement_date > (DATE '2024-09-13' - INTERVAL 18 MONTH)
