-- Conformed lease table.
-- DuckDB SQL over the raw exports registered as views under their table names.
SELECT lease_no, export_date, CASE WHEN site_no IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A') THEN NULL ELSE site_no END AS site_no, CASE WHEN tenant_name IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A') THEN NULL ELSE tenant_name END AS tenant_name, CASE WHEN lease_type IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A') THEN NULL ELSE lease_type END AS lease_type, CASE WHEN is_active IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A') THEN NULL ELSE is_active END AS is_active, commencement_date, termination_date, monthly_rent,
       CAST(row_number() OVER () - 1 AS BIGINT) AS src_ord
FROM tenant_leases
