-- Sites listed more than once within one export.
-- DuckDB SQL over the raw exports registered as views under their table names.
WITH keys AS (
  SELECT export_date, site_no FROM tower_sites GROUP BY 1, 2 HAVING count(*) > 1
),
rows AS (SELECT t.* FROM tower_sites t JOIN keys USING (export_date, site_no)),
distinct_rows AS (SELECT DISTINCT * FROM rows)
SELECT k.export_date, k.site_no,
       (SELECT CAST(count(*) AS BIGINT) FROM rows r WHERE r.export_date = k.export_date AND r.site_no = k.site_no) AS row_count,
       (SELECT CAST(count(*) AS BIGINT) FROM distinct_rows r WHERE r.export_date = k.export_date AND r.site_no = k.site_no) AS distinct_rows
FROM keys k
