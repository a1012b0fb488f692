-- 18-month lookback cutoff of each export date.
-- DuckDB SQL over the raw exports registered as views under their table names.
SELECT DISTINCT export_date, CAST(export_date - INTERVAL 18 MONTH AS DATE) AS cutoff FROM tower_sites
