-- Sites whose construction status is built or unknown.
-- DuckDB SQL over the raw exports registered as views under their table names.
WITH sites_all AS (SELECT *, row_number() OVER () AS ord FROM tower_sites),
s AS (SELECT * FROM sites_all WHERE export_date = DATE '2024-09-13'),
l AS (SELECT *, row_number() OVER () AS lord FROM tenant_leases),
le AS (SELECT * FROM l WHERE export_date = DATE '2024-09-13')
SELECT * EXCLUDE (ord) FROM s
WHERE status_of_progress IS NULL OR status_of_progress IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A') OR status_of_progress = 'Built'
