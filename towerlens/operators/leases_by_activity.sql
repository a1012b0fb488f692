-- Lease rows flagged exactly 'Yes'.
-- DuckDB SQL over the raw exports registered as views under their table names.
SELECT * FROM tenant_leases WHERE export_date = DATE '2024-09-13' AND is_active = 'Yes'
