-- Leases added, removed or changed between two exports.
-- DuckDB SQL over the raw exports registered as views under their table names.
WITH o AS (SELECT DISTINCT ON (lease_no) * FROM tenant_leases WHERE export_date = DATE '2024-08-14'),
n AS (SELECT DISTINCT ON (lease_no) * FROM tenant_leases WHERE export_date = DATE '2024-09-13'),
j AS (
  SELECT coalesce(n.lease_no, o.lease_no) AS lease_no,
         CASE WHEN n.lease_no IS NOT NULL THEN n.site_no ELSE o.site_no END AS site_no,
         CASE WHEN o.lease_no IS NULL THEN 'added'
              WHEN n.lease_no IS NULL THEN 'removed'
              WHEN o.is_active IS DISTINCT FROM n.is_active OR o.commencement_date IS DISTINCT FROM n.commencement_date
                   OR o.termination_date IS DISTINCT FROM n.termination_date THEN 'changed' END AS change,
         o.is_active AS old_is_active, n.is_active AS new_is_active
  FROM o FULL OUTER JOIN n ON o.lease_no = n.lease_no
)
SELECT * FROM j WHERE change IS NOT NULL
