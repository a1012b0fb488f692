-- One row of lease facts per site.
-- DuckDB SQL over the raw exports registered as views under their table names.
WITH l AS (SELECT *, row_number() OVER () AS lord FROM tenant_leases),
le AS (SELECT * FROM l WHERE export_date = DATE '2024-09-13')
SELECT site_no,
       CAST(count(*) AS BIGINT) AS n_leases,
       coalesce(bool_or(coalesce(is_active = 'Yes', false)), false) AS has_active,
       coalesce(bool_or(coalesce(is_active = 'No' AND termination_date IS NULL AND commencement_date > (DATE '2024-09-13' - INTERVAL 18 MONTH), false)), false) AS has_pending,
       bool_or(termination_date IS NULL) AS has_open_ended,
       max(termination_date) AS last_termination,
       arg_min_null(termination_date, lord) AS first_listed_termination
FROM le GROUP BY site_no
