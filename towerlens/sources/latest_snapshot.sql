-- Rows of the newest financial download.
-- DuckDB SQL over the raw exports registered as views under their table names.
WITH f AS (SELECT *, CASE WHEN source_file = 'data.xlsx' THEN CAST(0 AS HUGEINT)
            WHEN regexp_full_match(source_file, 'data \(([0-9]+)\)\.xlsx')
            THEN CAST(regexp_extract(source_file, 'data \(([0-9]+)\)\.xlsx', 1) AS HUGEINT) END AS version FROM site_financials)
SELECT * EXCLUDE (version) FROM f WHERE version = (SELECT max(version) FROM f)
