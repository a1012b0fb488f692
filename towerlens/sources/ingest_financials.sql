-- Newest financial download as a per-site table.
-- DuckDB SQL over the raw exports registered as views under their table names.
WITH f AS (SELECT *, CASE WHEN source_file = 'data.xlsx' THEN CAST(0 AS HUGEINT)
            WHEN regexp_full_match(source_file, 'data \(([0-9]+)\)\.xlsx')
            THEN CAST(regexp_extract(source_file, 'data \(([0-9]+)\)\.xlsx', 1) AS HUGEINT) END AS version, row_number() OVER () AS ford FROM site_financials),
newest AS (SELECT * FROM f WHERE version = (SELECT max(version) FROM f))
SELECT CASE WHEN source_file IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A') THEN NULL ELSE source_file END AS source_file, CASE WHEN tower_number IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A') THEN NULL ELSE tower_number END AS site_no, CASE WHEN tcf_status IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A') THEN NULL ELSE tcf_status END AS tcf_status,
       site_monthly_percentage_rev_share, gross_monthly_rent, monthly_fixed_rev_share, net_monthly_rent, monthly_cam, net_monthly_rent_incl_cam, monthly_ground_rent, monitoring_expense, insurance_expense, property_tax_expense, utilities_expense, maintenance_expense, monthly_site_operating_expenses, monthly_site_tcf, monthly_site_tcf_incl_cam,
       CAST(row_number() OVER (ORDER BY ford) - 1 AS BIGINT) AS src_ord
FROM newest
